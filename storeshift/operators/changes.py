"""Operators over the change history of catalog lines.

Lines of one product id are ordered by ``exported_at``. Price versions and editing
sessions are runs of consecutive lines, found with one window over the id followed
by an aggregate on (id, run number); both reuse the id partitioning, so each needs
a single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_versions(lines: DataFrame) -> DataFrame:
    """One row per price version of each id.

    Lines are ordered by exported_at, regular_price, sale_price (nulls first); a new
    version starts at an id's first line and wherever the (regular, sale) pair differs
    from the previous line's (null equals null). Output: id, blog_id, version,
    valid_from, valid_to, regular_price, sale_price, lines, prev_regular_price.
    """
    order = [F.col("exported_at").asc(), F.col("regular_price").asc_nulls_first(),
             F.col("sale_price").asc_nulls_first()]
    w = Window.partitionBy("id").orderBy(*order)
    same = (F.col("regular_price").eqNullSafe(F.lag("regular_price").over(w)) &
            F.col("sale_price").eqNullSafe(F.lag("sale_price").over(w)))
    starts = F.when((F.row_number().over(w) == 1) | ~same, 1).otherwise(0)
    marked = lines.select("id", "blog_id", "exported_at", "regular_price", "sale_price",
                          starts.alias("_start"))
    numbered = marked.withColumn("version", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = numbered.groupBy("id", "version").agg(
        F.min("exported_at").alias("valid_from"),
        F.min_by("blog_id", F.col("exported_at")).alias("blog_id"),
        F.min("regular_price").alias("regular_price"),
        F.min("sale_price").alias("sale_price"),
        F.count(F.lit(1)).alias("lines"))
    wv = Window.partitionBy("id").orderBy("version")
    return versions.select(
        "id", "blog_id", "version", "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        "regular_price", "sale_price", "lines",
        F.lag("regular_price").over(wv).alias("prev_regular_price"))


def edit_sessions(lines: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Runs of an id's lines where each is at most ``gap`` after the previous one."""
    w = Window.partitionBy("id").orderBy("exported_at")
    secs = gap.total_seconds()
    prev = F.lag("exported_at").over(w)
    delta = F.unix_micros(F.col("exported_at")) - F.unix_micros(prev)
    starts = F.when(prev.isNull() | (delta > F.lit(int(secs * 1_000_000))), 1).otherwise(0)
    marked = lines.select("id", "blog_id", "exported_at", starts.alias("_start"))
    numbered = marked.withColumn("_session", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("id", "_session").agg(
        F.min("blog_id").alias("blog_id"),
        F.min("exported_at").alias("session_start"),
        F.max("exported_at").alias("session_end"),
        F.count(F.lit(1)).alias("lines")).drop("_session")
