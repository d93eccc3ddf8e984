"""Ranking inside groups.

The catalog orders rows by row type, then SKU (ascending, nulls last), then id; that
order decides which duplicate gets which number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeshift.session import stage_table


def catalog_order(type_col: str = "type", sku_col: str = "sku", id_col: str = "id") -> list[Column]:
    return [F.col(type_col).asc_nulls_last(), F.col(sku_col).asc_nulls_last(), F.col(id_col).asc()]


def order_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``_bucket``: ranges of about equal size along the keys and the order within them.

    Spark draws the ranges from a sample of the rows, so a group of any size is cut where its
    rows lie. The table is written once, as another sample could give other ranges.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in keys], *order)
    return stage_table(ranged.withColumn("_bucket", F.spark_partition_id()), "ranked-rows")


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in its group (and optionally the group size).

    ``order`` must be total within a group. A group held by a large share of all rows is
    numbered by many tasks: a row's rank is the number of rows in the group's earlier buckets
    plus its position in its own. Pass few columns and join the rest later: all rows are
    written on the way.
    """
    cut = order_buckets(df, keys, order)
    sizes = cut.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate([*keys, "_bucket"])],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("_total"))
    # Only groups in several buckets or with several rows need a lookup; all others count 1 of 1.
    offsets = offsets.where("_total > 1")
    same = F.lit(True)
    for i, c in enumerate([*keys, "_bucket"]):
        same = same & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    position = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    numbered = cut.withColumn("_position", position).join(offsets, same, "left")
    rank = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_position")
    return numbered.select(*df.columns, rank.cast("int").alias(rank_col),
                           *([F.coalesce("_total", F.lit(1)).alias(size_col)] if size_col else []))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k within each group (no ties: ``order`` must be total).

    Two stages keep a hot group from landing in one task: rows are first cut to
    the top k within (group, salt bucket), where the bucket is a hash of
    ``salt_col``; the global top k of a group is always among those survivors, so the
    second ranking sees at most ``salt_buckets * k`` rows per group.
    """
    if salt_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        pre = df.withColumn("_bucket", bucket)
        w1 = Window.partitionBy(*keys, "_bucket").orderBy(*order)
        df = pre.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k) \
                .drop("_bucket", "_r1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
