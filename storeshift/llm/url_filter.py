"""Judging URLs by rules, and by gradient-boosted trees on lexical features where no rule fits.

The trees see the URL only: length, depth, digits, character entropy, parameters, and how
often the labelled URLs with the same host suffix or first folder were blocked. They are
trained with Spark ML on labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.llm.text import lower_ascii
from storeshift.session import stage_table


@dataclass(frozen=True)
class Rule:
    """Fits the host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))

FEATURES = ["url_length", "host_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_rate", "domain_rate", "section_rate"]

#: A blocked share starts from so many URLs of the average kind.
PRIOR = 20


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path``; both are empty without ``://``."""
    after = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return pages.withColumn("host", lower_ascii(F.regexp_extract(after, r"^[^/?#]*", 0))).withColumn(
        "path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: tuple[Rule, ...], attribute: str) -> Column:
    """An attribute of the longest rule that fits ``host`` and ``path``, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, attribute))).otherwise(chosen)
    return chosen


def with_features(pages: DataFrame, rates: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the lexical features; ``rates`` comes from ``blocked_rates``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    chars = F.greatest(F.length(url), F.lit(1))
    repeats = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c)))
    spread = F.aggregate(F.filter(repeats, lambda n: n > 0), F.lit(0.0), lambda sum_, n: sum_ + n * F.log2(n))

    def count(text: str | Column, regex: str) -> Column:
        return F.regexp_count(text, F.lit(regex)).cast("double")

    out = pages.select(
        "*", *[key.alias(f"_{name}") for name, key in _keys().items()], F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"), count(F.col("path"), "/[^/]").alias("depth"),
        count(F.col("host"), r"\.").alias("host_labels"), (count(url, "[0-9]") / chars).alias("digit_ratio"),
        (F.log2(chars) - spread / chars).alias("entropy"), count(url, "[?&][^?&#]").alias("parameters"),
        count(F.col("host"), "-").alias("hyphens"))
    overall = F.lit(rates.where("name is null").first()["rate"])
    for name in _keys():
        own = rates.where(F.col("name") == name).select(F.col("key").alias(f"_{name}"), F.col("rate").alias(name))
        out = out.join(F.broadcast(own), f"_{name}", "left").withColumn(name, F.coalesce(name, overall)).drop(f"_{name}")
    return out


def _keys() -> dict[str, Column]:
    """What the blocked shares are kept for: top-level domain, domain and first folder."""
    return {"suffix_rate": F.substring_index("host", ".", -1), "domain_rate": F.substring_index("host", ".", -2),
            "section_rate": F.regexp_extract("path", "^/[^/]*", 0)}


def blocked_rates(labelled: DataFrame) -> DataFrame:
    """``name, key, rate``: blocked share of the labelled URLs by host suffix and first folder.

    The row without a name has the overall share. There are at most three times as many
    rows as labelled URLs.
    """
    overall = labelled.agg(F.avg("label").alias("rate")).first()["rate"]
    each = labelled.select("label", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), key.alias("key")) for name, key in _keys().items()])).alias("k"))
    rates = each.groupBy("k.name", "k.key").agg(
        ((F.sum("label") + PRIOR * overall) / (F.count("*") + PRIOR)).alias("rate"))
    return stage_table(rates.unionByName(labelled.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("key"),
        F.lit(overall).alias("rate"))), "url-rates")


def fit_trees(labelled: DataFrame, rates: DataFrame, trees: int = 12, depth: int = 4) -> GBTClassificationModel:
    """Gradient-boosted trees on URLs with ``label`` 1 (blocked) or 0."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        with_features(labelled, rates)).select("features", "label")
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, maxBins=32).fit(
        stage_table(rows, "url-features"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None,
               sample: int = 20_000, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every URL.

    The longest rule that fits decides; its name is in ``rule``. Other URLs are judged by
    the trees, which learn from ``labelled`` (``url``, ``label``) or, without it, from the
    URLs that the rules judge. Training takes ``sample`` different labelled URLs at most,
    the same ones in each run. A null URL has an empty host and path and is judged like an empty one.
    With no labelled URL, or only one kind of them, the others get that kind, else ``allow``.
    """
    rows = with_parts(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))
    rows = rows.select("*", fitting_rule(rules, "name").alias("rule"), fitting_rule(rules, "verdict").alias("given"))
    if labelled is None:
        source = rows.where("rule is not null").select("url", (F.col("given") == "block").cast("double").alias("label"))
    else:
        source = labelled.select("url", F.col("label").cast("double").alias("label"))
    # Copies of a URL have the same hash: left in, a few frequent URLs would fill the sample.
    known = source.distinct().orderBy(F.xxhash64(F.lit(3), "url"), "label").limit(sample)
    known = stage_table(with_parts(known), "labelled-urls")
    kinds = sorted(r["label"] for r in known.select("label").distinct().collect())
    if len(kinds) < 2:
        score = rows.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    else:
        rates = blocked_rates(known)
        model = fit_trees(known, rates)
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(rows, rates))
        score = model.transform(assembled).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("given", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return score.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
