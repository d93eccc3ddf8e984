"""Cleaned views of one site's catalog: English and French lines, attributes, handles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.operators import catalog as ops
from storeshift.operators import handles as H
from storeshift.operators.ranking import catalog_order
from storeshift.sources.tables import catalog_lines

# Attribute columns of the wide attribute table and the slot name each one reads.
KNOWN_ATTRIBUTES = {"packaging": "packaging", "manufacturer": "Manufacturer", "color": "color"}


# What handles are derived from.
HANDLE_COLUMNS = ["id", "type", "sku", "name", "attributes"]


def site_english_lines(spark: SparkSession, data_dir: str, blog_id: int,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """English lines of one site, exact repeats once, cleaned as the import expects."""
    return ops.english_rows(catalog_lines(spark, data_dir, columns, blog_id=blog_id))


def site_handles(spark: SparkSession, data_dir: str, blog_id: int) -> DataFrame:
    """``id, type, sku, slug, handle`` of the English lines with attributes."""
    return H.line_handles(site_english_lines(spark, data_dir, blog_id, HANDLE_COLUMNS))


def site_rows_with_parents(spark: SparkSession, data_dir: str, blog_id: int) -> DataFrame:
    """Whole lines with their own handle and their parent's.

    Handles are numbered and looked up on a few columns; texts join them once, by id.
    """
    handles = H.attach_parent_handles(site_handles(spark, data_dir, blog_id))
    return H.with_handles(site_english_lines(spark, data_dir, blog_id), handles)


def catalog_english_rows(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """One site's valid English catalog lines: the cleaned input of the product import."""
    return site_english_lines(spark, data_dir, blog_id).select("id", "type", "sku", "name")


def catalog_french_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every French catalog line (all sites) with the base SKU it translates."""
    lines = catalog_lines(spark, data_dir, ["id", "blog_id", "sku", "name"])
    return ops.french_rows(lines).select("id", "blog_id", "sku", "base_sku", "name")


def attribute_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (line, complete attribute slot) over the whole catalog."""
    lines = catalog_lines(spark, data_dir)
    return ops.attribute_long(lines).select("id", F.col("slot").cast("int"), "key", "value")


def attribute_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with attributes; packaging, manufacturer and color columns."""
    return ops.attribute_wide(catalog_lines(spark, data_dir), KNOWN_ATTRIBUTES)


def attribute_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute keys each site uses, with the number of products carrying each."""
    return ops.attribute_key_inventory(catalog_lines(spark, data_dir))


def product_slugs(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Slug and numbered handle of each English product line of a site."""
    return site_handles(spark, data_dir, blog_id).select("id", "slug", "handle")


def duplicate_slug_report(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Lines whose slugs collide, ordered by name so a merchant can rename them."""
    rows = H.add_slug(ops.with_attributes(site_english_lines(spark, data_dir, blog_id, HANDLE_COLUMNS)))
    dups = H.duplicate_slugs(rows)
    return dups.select("id", "slug", "name").orderBy(F.col("name").asc(), F.col("id").asc())


def parent_handles(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Handle of each English line's parent product, found through the SKU prefix."""
    return H.attach_parent_handles(site_handles(spark, data_dir, blog_id)).select("id", "parent_key", "parent_handle")


def handle_collisions(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Handles that two or more products (non-variations) would share after numbering."""
    rows = site_handles(spark, data_dir, blog_id).where(~C.is_variation())
    grouped = rows.groupBy("handle").agg(F.count(F.lit(1)).alias("rows"),
                                         F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("rows") > 1)


def unique_handles_iterative(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Renumber colliding handles round by round until every product's handle is unique.

    Each round ranks the rows of every handle held more than once by type, SKU and
    id; the first keeps it and the k-th gets ``-k`` appended. The loop stops when a
    round changes nothing (checked with one small aggregate per round); lineage is cut
    every few rounds with a reliable checkpoint so the plan does not grow.
    """
    from storeshift.operators.iterative import renumber_until_unique
    rows = site_handles(spark, data_dir, blog_id).where(~C.is_variation()) \
        .select("id", "type", "sku", "handle")
    return renumber_until_unique(rows, catalog_order())
