"""Secret scanning with linked multi-part credentials, in DataFrame operations only.

Strong patterns (assigned passwords and tokens, access key ids, long hex strings) are
always reported. Weak candidates say little alone: a bare 40-character string, a login
name, a service address. They are reported only if the parts that complete them stand
in the same scope, a stretch of text around them. An interval join of the parts decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshift.session import stage_table


@dataclass(frozen=True)
class Pattern:
    """``value_group`` of a match must have ``min_chars`` characters. ``needs``: roles that must be near."""

    kind: str
    role: str
    regex: str
    value_group: int = 0
    min_chars: int = 0
    needs: tuple[str, ...] = ()


STRONG = (
    Pattern("assign", "secret", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                                r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Pattern("access", "identifier", r"AKIA[A-Z0-9]+", 0, 18),
    Pattern("hex", "secret", r"[0-9a-f]{16,}"),
)
WEAK = (
    Pattern("key", "secret", r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", needs=("identifier",)),
    Pattern("login", "identifier", r"""(?i:\b(?:user|username|login|client_?id|account))["']?\x20*[:=]\x20*["']?"""
                                   r"[A-Za-z0-9@_.-]{3,}", needs=("secret",)),
    Pattern("endpoint", "endpoint", r"(?i:\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3))://[^\s\"'<>]+",
            needs=("identifier", "secret")),
)

#: Characters between two parts of one credential, at most.
SCOPE_CHARS = 300


def find_matches(docs: DataFrame, patterns: tuple[Pattern, ...] = STRONG + WEAK, text_col: str = "text",
                 *keep: str) -> DataFrame:
    """``row``, ``keep`` and ``matches``: for each pattern that occurs, its matches and the gaps before them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select("row", *keep, text.alias("text"), *[
        F.regexp_extract_all(text, F.lit(p.regex), F.lit(0)).alias(p.kind) for p in patterns])
    # Splitting at the matches gives the text between them, and so their places.
    return found.select("row", *keep, F.filter(F.array(*[
        F.when(F.size(p.kind) > 0, F.struct(
            F.lit(i).alias("pattern"), F.transform(F.split("text", p.regex, -1), F.length).alias("gaps"),
            F.col(p.kind).alias("found"))) for i, p in enumerate(patterns)]), F.isnotnull).alias("matches"))


def place_spans(matched: DataFrame, patterns: tuple[Pattern, ...] = STRONG + WEAK) -> DataFrame:
    """``row, pattern, start, end`` (code points, end exclusive) of every match with a long enough value."""
    each = matched.select("row", F.explode("matches").alias("m")).select(
        "row", "m.pattern", F.posexplode(F.arrays_zip("m.gaps", "m.found")).alias("i", "x"))
    each = each.where("x.found is not null").select("row", "pattern", "i", "x.found", F.length("x.found").alias("chars"),
                                                    F.col("x.gaps").alias("gap"))
    end = F.sum(F.col("gap") + F.col("chars")).over(Window.partitionBy("row", "pattern").orderBy("i"))
    long_enough = F.lit(True)
    for i, p in enumerate(patterns):
        if p.min_chars:
            value = F.regexp_extract("found", p.regex, p.value_group)
            long_enough = F.when(F.col("pattern") == i, F.length(value) >= p.min_chars).otherwise(long_enough)
    return each.withColumn("end", end).where(long_enough).select(
        "row", "pattern", (F.col("end") - F.col("chars")).alias("start"), "end")


def completed_spans(spans: DataFrame, patterns: tuple[Pattern, ...] = STRONG + WEAK,
                    scope: int = SCOPE_CHARS) -> DataFrame:
    """Weak spans for which a part of every role they need lies within ``scope`` characters.

    An interval join: the text is cut into cells of ``scope`` characters, and a weak
    span meets only the parts that start in the cells its scope touches. For each cell
    and role, the first and the last part are enough to tell whether one is in reach,
    so a text full of parts can't multiply them.
    """
    cell = F.floor(F.col("start") / scope)
    role = F.element_at(F.array(*[F.lit(p.role) for p in patterns]), F.col("pattern") + 1)
    parts = spans.groupBy(F.col("row").alias("p_row"), cell.alias("p_cell"), role.alias("role")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    weak = [i for i, p in enumerate(patterns) if p.needs]
    reach = F.explode(F.sequence(F.greatest(F.floor((F.col("start") - scope) / scope), F.lit(0)),
                                 F.floor((F.col("end") + scope) / scope)))
    near = spans.where(F.col("pattern").isin(weak)).withColumn("cell", reach).join(
        parts, (F.col("row") == F.col("p_row")) & (F.col("cell") == F.col("p_cell"))
        & (F.col("last") >= F.col("start") - scope) & (F.col("first") <= F.col("end") + scope))
    roles = near.groupBy("row", "pattern", "start", "end").agg(F.collect_set("role").alias("roles"))
    complete = F.lit(False)
    for i in weak:
        needs = F.array(*map(F.lit, patterns[i].needs))
        complete = F.when(F.col("pattern") == i, F.size(F.array_except(needs, "roles")) == 0).otherwise(complete)
    return roles.where(complete).drop("roles")


def scan_secrets(docs: DataFrame, scope: int = SCOPE_CHARS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All reported spans of every row: ``doc_id, spans`` with ``spans: array<start, pattern, end, kind, weak>``.

    Spans are ordered by start, then pattern. They hold places, not the secrets
    themselves. A text without secrets, an empty one and a null one give an empty array.
    Repeated rows are scanned each on its own; an empty table gives an empty result.
    """
    patterns = STRONG + WEAK
    # The row number is written with the matches, so that it is the same in all later steps.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                           F.col(text_col).alias("text"))
    rows = stage_table(find_matches(numbered, patterns, "text", "doc_id"), "secret-scan")
    spans = stage_table(place_spans(rows, patterns), "secret-scan")
    weak = [i for i, p in enumerate(patterns) if p.needs]
    reported = spans.where(~F.col("pattern").isin(weak)).unionByName(completed_spans(spans, patterns, scope))
    kind = F.element_at(F.array(*[F.lit(p.kind) for p in patterns]), F.col("pattern") + 1)
    by_row = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "pattern", "end", kind.alias("kind"), F.col("pattern").isin(weak).alias("weak")))).alias("spans"))
    empty = F.array().cast(by_row.schema["spans"].dataType)
    return rows.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", empty).alias("spans"))
