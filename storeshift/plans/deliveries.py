"""Jobs over catalog exports as they were delivered: whole CSV files with any number of attributes.

Records and lines that would stop an import are written to a side table with the reason,
and the import goes on without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.operators import catalog as ops
from storeshift.operators import handles as H
from storeshift.operators import products as P
from storeshift.schemas import PRODUCT_COLUMNS
from storeshift.session import scratch_dir, stage_table
from storeshift.sources import csv_files, tables

# Columns of the import as this job returns them, by header in the import file.
IMPORT_COLUMNS = {
    "blog_id": "blog_id", "merge_key": "merge_key", "Handle": "handle", "Title": "title", "Body (HTML)": "body_html",
    "Vendor": "vendor", "Tags": "tags", "Published": "published_flag", "Option1 Name": "option_name",
    "Option1 Value": "option_value", "Variant SKU": "variant_sku", "Variant Grams": "grams", "Variant Price": "variant_price",
    "Variant Compare At Price": "variant_compare_at_price", "Variant Taxable": "taxable_flag", "Image Src": "image_src",
    "Image Position": "image_position", "Variant Image": "variant_image",
}


def merge_deliveries(records: DataFrame) -> DataFrame:
    """Per product, the line of the latest file."""
    return tables.newest_per_key(records, ["id"], "delivered_at")


def importable_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """English lines with attributes that the import can take, and those it can't, with the ``reason``.

    A SKU needs a namespace, a product's SKU must be its own within the site, and a line may
    hold an attribute only once.
    """
    english = ops.with_attributes(ops.english_rows(lines))
    shared = english.where(~C.is_variation() & F.col("sku").isNotNull()).groupBy("blog_id", "sku").agg(
        F.count(F.lit(1)).alias("products")).where("products > 1").select("blog_id", "sku", F.lit(True).alias("shared"))
    reason = F.coalesce(
        F.when(~F.col("sku").contains(":"), F.lit("SKU without namespace")),
        F.when(F.col("shared") & ~C.is_variation(), F.lit("SKU of several products")),
        F.when(C.repeated_attribute().isNotNull(), F.concat(F.lit("attribute held twice: "), C.repeated_attribute())))
    judged = stage_table(english.join(shared, ["blog_id", "sku"], "left").withColumn("reason", reason).drop("shared"), "judged-lines")
    return judged.where("reason is null").drop("reason"), judged.where("reason is not null")


def write_delivered_import(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Import all delivered files: one ``products-<site>.csv`` per site, and what was left out in ``set-aside``.

    Returns the import rows of all sites. ``folder`` should be new.
    """
    records, unreadable = csv_files.readable_records(stage_table(
        csv_files.catalog_file_records(tables.read_table(spark, data_dir, "catalog_files")), "delivered-records"))
    lines, refused = importable_lines(merge_deliveries(records))

    def noted(rows: DataFrame) -> DataFrame:
        return rows.select("blog_id", F.col("id").cast("string").alias("id"), "sku", "name", "delivered_at", "reason")

    noted(unreadable).unionByName(noted(refused)).write.parquet(f"{folder.rstrip('/')}/set-aside")

    within = ["blog_id"]
    handles = H.attach_parent_handles(H.line_handles(lines, within), within)
    products = stage_table(P.fold_products(H.with_handles(lines, handles), within), "delivered-products")
    csv_files.write_csv_per_key(products, "blog_id", folder, "products-{key}.csv", order=P.product_order(), columns=PRODUCT_COLUMNS)
    return products.select(*[F.col(f"`{c}`").alias(name) for c, name in IMPORT_COLUMNS.items()])


def delivered_catalog_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's product import from the delivered files, written to a fresh folder and returned."""
    return write_delivered_import(spark, data_dir, scratch_dir(spark, "delivered-import"))


def write_attribute_sheet(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write a table with one row per delivered product and one column per attribute name that occurs.

    Returns the written table. It belongs to a session that tells ``Size`` and ``size`` apart.
    """
    files = tables.read_table(spark, data_dir, "catalog_files")
    records = csv_files.parse_catalog_files(files)
    staged = scratch_dir(spark, "delivered-attributes")
    ops.with_attributes(merge_deliveries(records.where("id is not null"))).select("id", "attributes").write.parquet(staged)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    lines = exact.read.parquet(staged)
    # The product's own column comes first; an attribute named like it gets its place in the list all the same.
    sheet = ops.attribute_wide(lines, {key: key for key in ops.attribute_keys(lines)})
    sheet.toDF("product_id", *sheet.columns[1:]).write.parquet(folder)
    return exact.read.parquet(folder)


def attribute_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the attribute sheet: products and different values of each attribute column."""
    sheet = write_attribute_sheet(spark, data_dir, scratch_dir(spark, "attribute-sheet"))
    cells = sheet.unpivot([], [F.col(f"`{c.replace('`', '``')}`") for c in sheet.columns[1:]], "attribute", "value")
    return cells.where("value is not null").groupBy("attribute").agg(
        F.count(F.lit(1)).alias("products"), F.count_distinct("value").alias("distinct_values"))
