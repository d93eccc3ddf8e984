"""Product import jobs and the per-field views a merchant checks before importing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.functions.text import strip_ws
from storeshift.operators import products as P
from storeshift.operators.ranking import number_within
from storeshift.plans.catalog_views import site_english_lines, site_rows_with_parents
from storeshift.plans.reports import category_nodes
from storeshift.schemas import PRODUCT_COLUMNS
from storeshift.sources import tables

def read_template(spark: SparkSession, data_dir: str) -> list[str]:
    """Ordered header of the import template (a small fixed table of column names)."""
    rows = tables.template_columns(spark, data_dir).orderBy("position").collect()
    return P.check_template([r.column_name for r in rows])


def product_field_mapping(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Handle, title, SKU, body, vendor and prices of every line the import keeps."""
    rows = site_rows_with_parents(spark, data_dir, blog_id).where(F.col("parent_handle").isNotNull())
    return rows.select(
        "id",
        F.col("parent_handle").alias("handle"),
        P.blank_for_variation(F.col("name")).alias("title"),
        F.col("sku").alias("variant_sku"),
        P.blank_for_variation(F.col("description")).alias("body_html"),
        P.blank_for_variation(C.attribute_value("Manufacturer")).alias("vendor"),
        F.col("regular_price").alias("variant_price"),
        F.col("sale_price").alias("variant_compare_at_price"),
    )


def tag_normalization(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Import tag list of each English line ('' for variations)."""
    rows = site_english_lines(spark, data_dir, blog_id)
    return rows.select("id", P.blank_for_variation(P.import_tags()).alias("tags"))


def variant_fields(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Published and taxable flags, grams, option and prices of each English line."""
    rows = site_english_lines(spark, data_dir, blog_id)
    return rows.select(
        "id",
        P.published_flag().alias("published_flag"),
        P.taxable_flag().alias("taxable_flag"),
        P.grams().alias("grams"),
        P.option_name().alias("option_name"),
        P.option_value().alias("option_value"),
        F.col("regular_price").alias("price"),
        F.col("sale_price").alias("compare_at_price"),
    )


def image_positions(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Product image, variant image and image position of each English line."""
    rows = site_english_lines(spark, data_dir, blog_id)
    src = P.blank_for_variation(F.col("images"))
    return rows.select("id", src.alias("image_src"),
                       P.blank_unless_variation(F.col("images")).alias("variant_image"),
                       P.image_position(src).alias("image_position"))


def sku_namespace_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU without its namespace prefix; fails on a SKU that has none."""
    lines = tables.catalog_lines(spark, data_dir, ["id", "sku"]).where(F.col("sku").isNotNull())
    return lines.select("id", "sku", C.short_sku().alias("short_sku"))


def product_dropped_rows(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Every line of a site the product import leaves out, with the first reason."""
    lines = tables.catalog_lines(spark, data_dir, blog_id=blog_id)
    named = lines.withColumn("_name", C.filled_name())
    french = C.is_localized()
    ref = C.has_ref_error(F.col("_name"))
    no_attr = ~C.has_attributes()
    candidates = named.where(~french & ~ref & ~no_attr)
    parents = (candidates.where(~C.is_variation() & F.col("sku").isNotNull())
               .select(F.col("sku").alias("_psku")).distinct())
    keyed = named.withColumn("_pkey", C.parent_key())
    joined = keyed.join(parents, keyed["_pkey"] == parents["_psku"], "left")
    reason = (F.when(french, "french").when(ref, "ref_name").when(no_attr, "no_attributes")
              .when(F.col("_psku").isNull(), "no_parent"))
    return joined.select("id", "sku", "name", reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_key_groups(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Merge keys held by two or more import rows, with the ids the fold combines."""
    rows = site_rows_with_parents(spark, data_dir, blog_id).where(F.col("parent_handle").isNotNull())
    option = F.when(C.is_simple(), F.lit("Default Title")) \
              .otherwise(F.coalesce(C.attribute_value("packaging"), F.lit("")))
    keyed = rows.select("id", F.concat(F.col("parent_handle"), F.lit("-"),
                                       F.substring_index(option, ",", 1)).alias("merge_key"))
    grouped = keyed.groupBy("merge_key").agg(F.count(F.lit(1)).alias("rows"),
                                             F.array_sort(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("rows") > 1)


def variations_per_parent(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Number of variations and distinct packaging options of every parent product.

    Variations are counted per parent key first (partial aggregation), so a parent
    with a huge number of variations is reduced before the join.
    """
    lines = tables.catalog_lines(spark, data_dir, blog_id=blog_id) \
        .where(F.col("sku").isNotNull() & ~C.is_localized())
    parents = lines.where(~C.is_variation()).select("id", "sku")
    variations = lines.where(C.is_variation()).select(
        C.parent_key().alias("_pkey"), F.explode_outer(C.attribute_values("packaging")).alias("_opt"), "id")
    counts = variations.groupBy("_pkey").agg(F.countDistinct("id").alias("variations"),
                                             F.countDistinct("_opt").alias("distinct_options"))
    joined = parents.join(counts, parents["sku"] == counts["_pkey"], "left")
    return joined.select("id", "sku", F.coalesce("variations", F.lit(0)).alias("variations"),
                         F.coalesce("distinct_options", F.lit(0)).alias("distinct_options"))


def build_site_products(spark: SparkSession, data_dir: str, blog_id: int,
                        template: Sequence[str] | None = None, ordered: bool = True) -> DataFrame:
    return P.build_products(site_rows_with_parents(spark, data_dir, blog_id),
                            template or PRODUCT_COLUMNS, ordered=ordered)


def product_import(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """One site's product import table, ordered by handle, in the template's columns."""
    return build_site_products(spark, data_dir, blog_id, read_template(spark, data_dir))


def collection_import(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """The collections of each imported product, in place of the categories that the import keeps only as tags.

    A product in ``Drinks > Tea`` is in the collections ``Drinks`` and ``Drinks > Tea``.
    """
    products = site_rows_with_parents(spark, data_dir, blog_id).where(
        ~C.is_variation() & F.col("parent_handle").isNotNull() & F.col("categories").isNotNull())
    nodes = category_nodes(products.select("id", "parent_handle", "categories"))
    return nodes.select(F.col("id").alias("product_id"), F.col("parent_handle").alias("handle"),
                        F.array_join("node", " > ").alias("collection")).distinct()


def product_gallery_import(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Every image of each imported product, its variations' images included, with its gallery position.

    Images follow their lines: products before variations, then by SKU and id. An image that
    a product lists again keeps its first place.
    """
    lines = site_rows_with_parents(spark, data_dir, blog_id).where(F.col("parent_handle").isNotNull())
    images = lines.select(
        F.col("parent_id").alias("product_id"), F.col("parent_handle").alias("handle"), C.is_variation().alias("variation"),
        "sku", "id", F.posexplode(F.split("images", ",")).alias("place", "entry"))
    images = images.withColumn("image_src", strip_ws("entry")).where(F.col("image_src") != "")
    first = images.groupBy("product_id", "handle", "image_src").agg(F.min(F.struct(
        "variation", F.col("sku").isNull().alias("no_sku"), "sku", "id", "place")).alias("first"))
    flat = first.select("product_id", "handle", "image_src", "first.*")
    order = [F.col(c).asc() for c in ("variation", "no_sku", "sku", "id", "place")]
    return number_within(flat, ["product_id"], order, "image_position").select(
        "product_id", "handle", "image_src", "image_position")


def variant_collapse(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Folded import rows keyed by merge key, with how many lines each folds."""
    rows = site_rows_with_parents(spark, data_dir, blog_id).where(F.col("parent_handle").isNotNull())
    folded = P.collapse_variants(P.add_merge_key(P.map_product_fields(rows)))
    return folded.select("merge_key", "Handle", "Title", "Variant SKU", "Option1 Value",
                         "Variant Price", "Variant Compare At Price", "Variant Grams",
                         F.col("_rows").alias("rows"))


def template_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each template column with whether the product import produces it."""
    known = F.array(*[F.lit(c) for c in PRODUCT_COLUMNS])
    cols = tables.template_columns(spark, data_dir)
    return cols.select(F.col("position").cast("int"), "column_name",
                       F.coalesce(F.array_contains(known, F.col("column_name")), F.lit(False))
                       .alias("known")).orderBy("position")

