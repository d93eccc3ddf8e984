"""Jobs over the catalog snapshot and its later change exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.functions.time import utc_date
from storeshift.operators import catalog as ops
from storeshift.operators import changes as CH
from storeshift.operators import handles as H
from storeshift.operators import products as P
from storeshift.operators.ranking import top_k_per_group
from storeshift.plans.catalog_views import HANDLE_COLUMNS
from storeshift.schemas import CATALOG_COLUMNS, LINE_COLUMNS
from storeshift.session import stage_table
from storeshift.sources import csv_files, tables

# Default previous-import time of the incremental product import.
DEFAULT_SINCE = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def catalog_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog: per id, the newest line over the snapshot and the changes."""
    return tables.current_catalog(spark, data_dir)


def catalog_sync_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products new or changed since the snapshot, with the names of changed columns."""
    snapshot = tables.catalog_lines(spark, data_dir, CATALOG_COLUMNS)
    current = tables.current_catalog(spark, data_dir)
    compared = [c for c in CATALOG_COLUMNS if c not in ("id", "exported_at")]
    s = snapshot.select("id", *[F.col(c).alias(f"_s_{c}") for c in compared],
                        F.lit(True).alias("_in_snapshot"))
    joined = current.join(s, "id", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c))
                               for c in sorted(compared)]), lambda x: x.isNotNull())
    out = joined.select("id", "blog_id", "exported_at", F.col("_in_snapshot"), diffs.alias("_diff"))
    is_new = F.col("_in_snapshot").isNull()
    out = out.where(is_new | (F.size("_diff") > 0))
    return out.select("id", "blog_id",
                      F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("status"),
                      F.when(is_new, F.lit(None)).otherwise(F.col("_diff")).alias("changed"),
                      "exported_at")


def stale_change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change lines that lose the merge to a newer line of the same product."""
    rows = tables.read_table(spark, data_dir, "catalog_rows").select("id", "exported_at")
    changes = tables.read_table(spark, data_dir, "catalog_changes").select("id", "exported_at")
    newest = rows.unionByName(changes).groupBy("id").agg(F.max("exported_at").alias("newest"))
    snap = rows.groupBy("id").agg(F.max("exported_at").alias("_snap"))
    stale = changes.distinct().join(newest, "id").where(F.col("exported_at") < F.col("newest"))
    out = stale.join(snap, "id", "left")
    return out.select("id", "exported_at", "newest",
                      F.coalesce(F.col("exported_at") < F.col("_snap"), F.lit(False))
                      .alias("before_snapshot"))


def price_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's price versions as validity intervals."""
    versions = CH.price_versions(tables.all_catalog_lines(spark, data_dir))
    return versions.select("id", "valid_from", "valid_to", "regular_price", "sale_price", "lines")


def price_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month, products whose regular price went up or down."""
    v = CH.price_versions(tables.all_catalog_lines(spark, data_dir))
    up = F.col("regular_price") > F.col("prev_regular_price")
    down = F.col("regular_price") < F.col("prev_regular_price")
    moved = v.where(up | down).select("blog_id", "id", F.substring(utc_date("valid_from").cast("string"), 1, 7).alias("month"),
                                      up.alias("_up"), down.alias("_down"))
    return moved.groupBy("blog_id", "month").agg(
        F.count_distinct(F.when(F.col("_up"), F.col("id"))).alias("raised"),
        F.count_distinct(F.when(F.col("_down"), F.col("id"))).alias("lowered"))


def product_edit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each product's change lines grouped into sessions split by quiet gaps."""
    sessions = CH.edit_sessions(tables.change_lines(spark, data_dir), dt.timedelta(minutes=gap_minutes))
    return sessions.select("id", "blog_id", "session_start", "session_end", "lines")


def most_changed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per site, the k products with the most change lines."""
    changes = tables.change_lines(spark, data_dir)
    per_id = changes.groupBy("id").agg(
        F.min("blog_id").alias("blog_id"),
        F.count(F.lit(1)).alias("changes"),
        F.max("exported_at").alias("last_change"),
        F.max(F.struct("exported_at", "sku", "name")).alias("_last"))
    ranked = top_k_per_group(per_id, ["blog_id"], [F.col("changes").desc(), F.col("id").asc()], k,
                             salt_col="id")
    return ranked.select("blog_id", "id", F.col("rank").cast("int"), "changes", "last_change",
                         F.col("_last.sku").alias("sku"), F.col("_last.name").alias("name"))


def _handles(lines: DataFrame) -> DataFrame:
    return H.line_handles(ops.english_rows(lines))


def handle_changes_after_sync(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Products whose handle (URL) changes when recomputed on the synced catalog."""
    before = _handles(tables.catalog_lines(spark, data_dir, HANDLE_COLUMNS, blog_id=blog_id)) \
        .select("id", F.col("handle").alias("old_handle"))
    current = tables.current_catalog(spark, data_dir, blog_id, HANDLE_COLUMNS)
    after = _handles(current).where(~C.is_variation()).select("id", F.col("handle").alias("new_handle"))
    joined = before.join(after, "id")
    return joined.where(F.col("old_handle") != F.col("new_handle"))


def product_import_after_sync(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """One site's product import rebuilt from the current catalog."""
    from storeshift.plans.products import read_template
    handles = H.attach_parent_handles(_handles(tables.current_catalog(spark, data_dir, blog_id, HANDLE_COLUMNS)))
    rows = H.with_handles(ops.english_rows(tables.current_catalog(spark, data_dir, blog_id, LINE_COLUMNS)), handles)
    return P.build_products(rows, read_template(spark, data_dir))


def product_import_incremental(spark: SparkSession, data_dir: str, blog_id: int = 1,
                               since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Follow-up product import: only products with a line changed after ``since``.

    Products that the full import of the snapshot already brought over keep the handle
    it gave them, whatever was renamed or added since. Only the import rows of handles
    whose parent or any variation has a change line newer than ``since`` are kept.
    """
    from storeshift.plans.products import read_template
    current = tables.current_catalog(spark, data_dir, blog_id, HANDLE_COLUMNS)
    imported = _handles(tables.catalog_lines(spark, data_dir, HANDLE_COLUMNS, blog_id=blog_id)).select("id", "handle")
    slugs = stage_table(H.add_slug(ops.with_attributes(ops.english_rows(current))).select("id", "type", "sku", "slug"), "slugs")
    handles = H.attach_parent_handles(H.keep_handles(slugs, stage_table(imported, "imported-handles")))
    rows = H.with_handles(ops.english_rows(tables.current_catalog(spark, data_dir, blog_id, LINE_COLUMNS)), handles)
    changed_ids = tables.read_table(spark, data_dir, "catalog_changes") \
        .where((F.col("blog_id") == F.lit(blog_id)) & (F.col("exported_at") > F.lit(since).cast("timestamp"))) \
        .select("id").distinct()
    touched = rows.join(changed_ids, "id", "left_semi").where(F.col("parent_handle").isNotNull()) \
        .select(F.col("parent_handle").alias("_touched")).distinct()
    template = read_template(spark, data_dir)
    folded = P.fold_products(rows)
    kept = folded.join(touched, folded["Handle"] == touched["_touched"], "left_semi")
    return P.conform_to_template(P.order_products(kept), template)


def catalog_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog from all delivered CSV files: per product, the line of the latest file.

    Each file has its own header and any number of attribute slots. A record without an
    ID can't be told apart from others and is left out.
    """
    records = csv_files.parse_catalog_files(tables.read_table(spark, data_dir, "catalog_files"))
    return tables.newest_per_key(records.where(F.col("id").isNotNull()), ["id"], "delivered_at")
