"""Exact de-duplication by full content, safe for texts that a large share of rows repeat.

Equal texts are combined in three steps, and each step groups by the text itself, not
only by its digest:

1. each scan task combines the copies it reads (the partial stage of the aggregate);
2. groups are merged under the digest, the text and a salt taken from the row's id,
   so a text held by a third of all rows is spread over ``salts`` groups;
3. the winners of the salts are merged under the digest and the text.

The result comes back to the rows over the digest alone, which moves no text. If two
different texts ever share a digest, those rows are joined on the text as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.llm.text import SPACE
from storeshift.session import stage_table

# Length and id in one number, so that one hash aggregate can take the maximum:
# length * 2^65 + (2^63 - id). Null ids count as 0, after every real id.
_RANK = """cast(length(text) as decimal(38,0)) * 36893488147419103232
           + coalesce(9223372036854775808 - cast(doc_id as decimal(20,0)), 0)"""
_KEEP_ID = """nullif(9223372036854775808 - cast(best % 36893488147419103232 as decimal(20,0)),
                     9223372036854775808)"""


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per input row: its group of equal texts and whether it is the one to keep.

    Texts are equal when they are identical without white space. The row with the most
    characters in its original text stays, then the one with the smallest id.

    Returns ``doc_id, keep_id, group_size, kept, digest``. A null text counts as empty;
    a null id sorts after all others. Rows that repeat both id and text are the same
    document: they count in ``group_size`` and share one ``kept`` flag. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("body", F.regexp_replace("text", SPACE + "+", "")).select(
        "doc_id", "body", digest(F.col("body")).alias("digest"), F.expr(_RANK).alias("rank"))

    salted = (rows.groupBy("digest", "body", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.max("rank").alias("best"), F.count("*").alias("size")))
    groups = salted.groupBy("digest", "body").agg(F.max("best").alias("best"), F.sum("size").alias("size"))
    by_digest = stage_table(
        groups.groupBy("digest").agg(F.max("best").alias("best"), F.sum("size").alias("size"),
                                     F.count("*").alias("texts")), "exact-dedup")

    out = rows.drop("body").join(by_digest.where("texts = 1"), "digest")
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = rows.join(shared, "digest", "left_semi")
        out = out.drop("texts").unionByName(
            clashing.join(groups.join(shared, "digest", "left_semi"), ["digest", "body"]).drop("body"))
    return out.select("doc_id", F.expr(_KEEP_ID).cast("long").alias("keep_id"),
                      F.col("size").alias("group_size"), (F.col("rank") == F.col("best")).alias("kept"), "digest")
