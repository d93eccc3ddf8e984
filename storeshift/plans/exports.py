"""Jobs that write import files: products, translations and customers.

Single-file formats (one customer file per site, one translation file) go through
one task per file by nature; product imports are written as part files, range
partitioned by handle so that no product's rows are split across two files.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.operators import catalog as ops
from storeshift.operators import handles as H
from storeshift.operators import products as P
from storeshift.plans import customers as CP
from storeshift.plans import translations as TP
from storeshift.plans.catalog_views import HANDLE_COLUMNS, site_rows_with_parents
from storeshift.plans.products import read_template
from storeshift.schemas import CUSTOMER_FIELDS
from storeshift.session import scratch_dir
from storeshift.sources import csv_files, tables

CUSTOMER_HEADERS = dict(CUSTOMER_FIELDS)
CUSTOMER_FILE = "users-{key}-{epoch}.csv"


def _epoch(epoch: int | None) -> int:
    return int(time.time()) if epoch is None else int(epoch)


# --- products -------------------------------------------------------------------------

def all_site_products(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Product import rows of every site, handles numbered per site (with ``blog_id``)."""
    within = ["blog_id"]
    narrow = ops.english_rows(tables.catalog_lines(spark, data_dir, ["blog_id", *HANDLE_COLUMNS]))
    handles = H.attach_parent_handles(H.line_handles(narrow, within), within)
    rows = H.with_handles(ops.english_rows(tables.catalog_lines(spark, data_dir)), handles)
    folded = P.fold_products(rows, within)
    if ordered:
        folded = P.order_products(folded, within)
    return folded


def product_import_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product import of every site in one run: ``blog_id`` then the template columns."""
    template = read_template(spark, data_dir)
    folded = all_site_products(spark, data_dir, ordered=True)
    return folded.select("blog_id", *[F.col(f"`{c}`") for c in template])


def write_products_by_handle(folded: DataFrame, folder: str, template: list[str],
                             within: list[str] = (), files: int | None = None) -> None:
    """Write part files in which every handle's rows sit together, in import order.

    Range partitioning on (site, handle) sends all rows of a handle to one partition;
    sorting within partitions gives each file the import order. An earlier import in ``folder``
    is in use until the new one is complete; then it is kept beside the folder.
    """
    n = files or folded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parted = folded.repartitionByRange(int(n), *[F.col(c) for c in within], F.col("Handle"))
    ordered = parted.sortWithinPartitions(*P.product_order(within))
    out = ordered.select(*within, *[F.col(f"`{c}`") for c in template])
    staged = f"{folder.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = out.write.options(**csv_files.CSV_WRITE_OPTIONS)
    if within:
        writer = writer.partitionBy(*within)
    writer.csv(staged)
    csv_files.replace_folder(folded.sparkSession, staged, folder)


def product_export_files(spark: SparkSession, data_dir: str, folder: str, blog_id: int = 1,
                         files: int | None = None) -> str:
    """Write one site's product import as part files (no product spans two files)."""
    template = read_template(spark, data_dir)
    folded = _site_folded(spark, data_dir, blog_id)
    write_products_by_handle(folded, folder, template, files=files)
    return folder


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per written part file: rows, handles, first and last handle, and how many
    of its handles also occur in another file (zero when no product spans two files)."""
    rows = spark.read.options(**csv_files.CSV_READ_OPTIONS).csv(folder) \
        .select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"), "Handle")
    spread = rows.groupBy("Handle").agg(F.countDistinct("file").alias("_files"))
    per_handle = rows.groupBy("file", "Handle").agg(F.count(F.lit(1)).alias("_rows")) \
        .join(spread, "Handle", "left")
    return per_handle.groupBy("file").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("handles"),
        F.min("Handle").alias("first_handle"), F.max("Handle").alias("last_handle"),
        F.sum(F.when(F.col("_files") > 1, 1).otherwise(0)).alias("handles_in_other_files"))


def product_export_file_report(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Write one site's product import as part files into a fresh folder under the
    checkpoint root and summarise the files written."""
    folder = product_export_files(spark, data_dir, scratch_dir(spark, "product-export"), blog_id)
    return export_file_summary(spark, folder)


def _site_folded(spark: SparkSession, data_dir: str, blog_id: int) -> DataFrame:
    return P.fold_products(site_rows_with_parents(spark, data_dir, blog_id))


def write_product_import_all_sites(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write one import folder per site (``blog_id=<site>/part-*.csv``)."""
    template = read_template(spark, data_dir)
    write_products_by_handle(all_site_products(spark, data_dir), folder, template, within=["blog_id"])
    return folder


# --- translations ---------------------------------------------------------------------

def write_translation_pairs(spark: SparkSession, data_dir: str, path: str, blog_id: int = 1) -> str:
    """Write the translation import of one site as one ``source,target`` CSV file."""
    return csv_files.write_single_csv(TP.translation_pairs(spark, data_dir, blog_id), path)


def write_translation_pairs_after_sync(spark: SparkSession, data_dir: str, path: str, blog_id: int = 1) -> str:
    """Write one site's translation import from the current catalog, over any earlier file."""
    return csv_files.write_single_csv(TP.translation_pairs_after_sync(spark, data_dir, blog_id), path)


def write_translation_pairs_all_sites(spark: SparkSession, data_dir: str, folder: str) -> dict:
    """Write one ``translations-<site>.csv`` per site."""
    pairs = TP.translation_pairs_all_sites(spark, data_dir)
    sites = [r.blog_id for r in tables.sites(spark, data_dir).select("blog_id").collect()]
    return csv_files.write_csv_per_key(pairs, "blog_id", folder, "translations-{key}.csv", keys=sites)


# --- current catalog ------------------------------------------------------------------

def _catalog_versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions of the catalog table, oldest first; a stopped run leaves none."""
    return [path for path in csv_files.list_files(spark, folder) if csv_files.path_exists(spark, f"{path}/_SUCCESS")]


def read_catalog_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the table that ``upsert_catalog_table`` keeps, or None before the first."""
    versions = _catalog_versions(spark, folder)
    return spark.read.parquet(versions[-1]) if versions else None


def upsert_catalog_table(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Merge the snapshot and its change exports into the catalog table in ``folder``, one row per id.

    The newest line of each id wins, so a rerun gives the same table. Each run writes a new
    version beside the earlier ones, which readers use until it is complete.
    """
    lines = tables.current_catalog(spark, data_dir)
    held = read_catalog_table(spark, folder)
    if held is not None:
        lines = tables.newest_per_key(held.unionByName(lines), ["id"], "exported_at")
    path = f"{folder.rstrip('/')}/{time.time_ns():020d}"
    lines.write.parquet(path)
    return path


# --- customers ------------------------------------------------------------------------

def _customer_file(df: DataFrame) -> DataFrame:
    return csv_files.with_headers(df.drop("user_id"), CUSTOMER_HEADERS)


def write_customer_import(spark: SparkSession, data_dir: str, folder: str, blog_id: int = 1,
                          epoch: int | None = None) -> str:
    """Write ``users-<site>-<epoch>.csv``: 19 columns, header-only when no users."""
    df = _customer_file(CP.customer_import(spark, data_dir, blog_id))
    name = CUSTOMER_FILE.format(key=blog_id, epoch=_epoch(epoch))
    return csv_files.write_single_csv(df, f"{folder.rstrip('/')}/{name}")


def write_customer_import_all_sites(spark: SparkSession, data_dir: str, folder: str,
                                    epoch: int | None = None) -> dict:
    """Write one ``users-<site>-<epoch>.csv`` per site of ``shop_sites``."""
    df = _customer_file(CP.customer_import_all_sites(spark, data_dir))
    sites = [r.blog_id for r in tables.sites(spark, data_dir).select("blog_id").collect()]
    name = CUSTOMER_FILE.replace("{epoch}", str(_epoch(epoch)))
    return csv_files.write_csv_per_key(df, "blog_id", folder, name, keys=sites)


def _marker_path(state_dir: str, blog_id: int) -> str:
    return f"{state_dir.rstrip('/')}/last-customer-export-{blog_id}.txt"


def last_export_time(spark: SparkSession, state_dir: str, blog_id: int,
                     default: dt.datetime = CP.DEFAULT_SINCE) -> dt.datetime:
    path = _marker_path(state_dir, blog_id)
    if not csv_files.path_exists(spark, path):
        return default
    text = spark.read.text(path).first()[0].strip()
    return dt.datetime.fromisoformat(text)


def write_customer_import_incremental(spark: SparkSession, data_dir: str, folder: str,
                                      state_dir: str, blog_id: int = 1,
                                      epoch: int | None = None) -> str:
    """Export customers changed since the last successful export, then record its time.

    The recorded time is this run's start, written only after the file is complete,
    so a failed or stopped run leaves the previous time in place.
    """
    started = dt.datetime.fromtimestamp(_epoch(epoch), tz=dt.timezone.utc)
    since = last_export_time(spark, state_dir, blog_id)
    df = _customer_file(CP.customer_import_incremental(spark, data_dir, blog_id, since))
    name = CUSTOMER_FILE.format(key=blog_id, epoch=_epoch(epoch))
    path = csv_files.write_single_csv(df, f"{folder.rstrip('/')}/{name}")
    csv_files.write_text_file(spark, _marker_path(state_dir, blog_id), started.isoformat() + "\n")
    return path
