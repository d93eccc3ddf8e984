"""Load the store export tables from a folder of Parquet tables.

The folder holds one ``<name>.parquet`` table per export: ``catalog_rows`` (product
snapshot), ``catalog_changes`` (later change exports), ``site_users``,
``customer_profiles``, ``geo_countries``, ``geo_states``, ``shop_sites`` and
``template_columns``.

Loaders return lazy DataFrames. Column pruning and filters in later steps reach the
Parquet scan, so loaders never select more than the caller asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions.catalog import packed_attributes
from storeshift.schemas import CATALOG_COLUMNS, LINE_COLUMNS, PROFILE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def select_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of catalog lines, where ``attributes`` packs all attribute slots that the table has."""
    return df.select(*[packed_attributes(df.columns).alias(c) if c == "attributes" and c not in df.columns else c
                       for c in columns])


def catalog_lines(spark: SparkSession, data_dir: str,
                  columns: Sequence[str] | None = None,
                  blog_id: int | None = None, only: Column | None = None) -> DataFrame:
    """Catalog snapshot lines with exact repeats removed.

    Lines that share an ``id`` are copies of one line, so de-duplicating on ``id``
    alone is exact and hashes only the key; the selected columns travel with it. (A ``distinct`` over all selected
    columns would hash every long text column; measured 2.5 times slower for jobs
    that read descriptions.) ``blog_id`` restricts to one site; the filter is pushed
    into the Parquet scan. ``only`` restricts to the lines that meet it, before repeats are removed.
    """
    df = read_table(spark, data_dir, "catalog_rows")
    if blog_id is not None:
        df = df.where(F.col("blog_id") == F.lit(blog_id))
    if only is not None:
        df = df.where(only)
    cols = list(columns) if columns else list(LINE_COLUMNS)
    if "id" not in cols:
        cols = ["id"] + cols
    return select_lines(df, cols).dropDuplicates(["id"])


def change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-export lines with exact repeats removed (an id may have many lines)."""
    return read_table(spark, data_dir, "catalog_changes").select(*CATALOG_COLUMNS).dropDuplicates()


def all_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and change lines together, each distinct line once."""
    rows = read_table(spark, data_dir, "catalog_rows").select(*CATALOG_COLUMNS)
    changes = read_table(spark, data_dir, "catalog_changes").select(*CATALOG_COLUMNS)
    return rows.unionByName(changes).dropDuplicates()


def newest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Written as one aggregate of ``max(struct(order_col, other columns))``: it is
    combined map-side before the shuffle (a hot key costs one row per task, not all
    its rows), repeated rows need no prior de-duplication, and ties on ``order_col``
    resolve deterministically by the remaining columns.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_w")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order_col] + others]) \
              .select(*df.columns)


def current_catalog(spark: SparkSession, data_dir: str, blog_id: int | None = None,
                    columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Per id, the newest line over the snapshot and the change exports.

    With ``blog_id``, the newest lines that belong to this site; only ids that have a line in
    the site are merged. ``columns`` names all columns that are read.
    """
    read = list(dict.fromkeys(["id", "blog_id", "exported_at", *columns]))
    lines = select_lines(read_table(spark, data_dir, "catalog_rows"), read).unionByName(
        select_lines(read_table(spark, data_dir, "catalog_changes"), read))
    if blog_id is not None:
        in_site = F.col("blog_id") == F.lit(blog_id)
        lines = lines.join(lines.where(in_site).select("id").distinct(), "id", "left_semi")
    newest = newest_per_key(lines, ["id"], "exported_at")
    return (newest if blog_id is None else newest.where(in_site)).select(*columns)


def site_members(spark: SparkSession, data_dir: str, blog_id: int | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Site memberships, one row per (blog_id, user_id); repeats of a pair are copies."""
    df = read_table(spark, data_dir, "site_users")
    if blog_id is not None:
        df = df.where(F.col("blog_id") == F.lit(blog_id))
    cols = list(columns) if columns else df.columns
    for key in ("user_id", "blog_id"):
        if key not in cols:
            cols = [key] + cols
    return df.select(*cols).dropDuplicates(["blog_id", "user_id"])


def current_profiles(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                     columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Each user's customer profile with the greatest ``updated_at``.

    With ``users``, only profiles of these users (column ``user_id``) are merged.
    ``columns`` names all columns that are wanted; others aren't read, but for those that
    decide between profiles.
    """
    profiles = read_table(spark, data_dir, "customer_profiles").select(
        *dict.fromkeys(["user_id", "updated_at", *columns]))
    if users is not None:
        profiles = profiles.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return newest_per_key(profiles, ["user_id"], "updated_at").select(*columns)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_countries").select("country_code", "country_name")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_states").select("country_code", "state_code", "state_name")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_sites")


def template_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "template_columns").select("position", "column_name")
