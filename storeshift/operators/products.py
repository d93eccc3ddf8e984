"""Product import: map catalog lines to import fields, fold variants, conform to a template.

Field rules of the import:

* ``Variant Price`` is the regular price and ``Variant Compare At Price`` the sale
  price, as the source store's export has always been imported.
* Variation rows carry no title, body, vendor, tags or product image (``''``), and
  product rows carry no variant image (``''``).
* Option 1 is ``Title``/``Default Title`` for simple products, otherwise
  ``Packaging`` and the line's ``packaging`` attribute.
* Grams are pounds x 453.59, rounded half to even on the exact value; no weight is 0.
* A parent and its first variation (same handle and first option value) fold into one
  row: product-level fields come from the first row in catalog order, variant-level
  fields from the last non-empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.functions.text import decode_entities, strip_ws
from storeshift.schemas import PRODUCT_COLUMNS, PRODUCT_EMPTY_COLUMNS, PRODUCT_REQUIRED_COLUMNS

GRAMS_PER_POUND = 453.59
MIN_IMAGE_URL_LENGTH = 10

# Fields taken from the first row of a folded group; all others from the last.
FIRST_ROW_FIELDS = ["Title", "Body (HTML)", "Vendor", "Tags", "Published", "Image Src", "Variant SKU"]


def import_tags(tag_sep: str = "") -> Column:
    """Tag list of a line: categories and tags glued, split on '>' and ',', each token
    stripped, distinct, sorted by code point, joined by ',', then entities decoded.

    Empty tokens are kept. With the default ``tag_sep`` the last category and the
    first tag run together ('Tea' + 'hot' -> 'Teahot'), as the store's export did.
    """
    glued = F.concat_ws(tag_sep, F.coalesce(F.col("categories"), F.lit("")),
                        F.coalesce(F.col("tags"), F.lit("")))
    tokens = F.split(strip_ws(glued), "[>,]")
    cleaned = F.array_sort(F.array_distinct(F.transform(tokens, strip_ws)))
    return decode_entities(F.array_join(cleaned, ","))


def published_flag() -> Column:
    return F.when(F.col("published") == 1, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def taxable_flag() -> Column:
    return F.when(F.col("tax_status") == "taxable", F.lit("TRUE")).otherwise(F.lit("FALSE"))


def grams() -> Column:
    return F.rint(F.coalesce(F.col("weight_lbs") * F.lit(GRAMS_PER_POUND), F.lit(0.0))).cast("bigint")


def option_name() -> Column:
    return F.when(C.is_simple(), F.lit("Title")).otherwise(F.lit("Packaging"))


def option_value() -> Column:
    return F.when(C.is_simple(), F.lit("Default Title")).otherwise(C.attribute_value("packaging"))


def blank_for_variation(c: Column) -> Column:
    return F.when(C.is_variation(), F.lit("")).otherwise(c)


def blank_unless_variation(c: Column) -> Column:
    return F.when(C.is_variation(), c).otherwise(F.lit(""))


def image_position(image_src: Column) -> Column:
    """Null when the image text is shorter than a URL can be, else 1 (also for null)."""
    return F.when(F.length(image_src) < MIN_IMAGE_URL_LENGTH, F.lit(None).cast("int")) \
            .otherwise(F.lit(1))


def map_product_fields(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Import fields of every kept line (rows carry ``parent_handle``).

    Keeps ``id``, ``type`` and ``sku`` under private names for ordering the fold.
    """
    return rows.select(
        *within,
        F.col("id").alias("_id"),
        F.col("type").alias("_type"),
        F.col("sku").alias("_sku"),
        F.col("parent_handle").alias("Handle"),
        blank_for_variation(F.col("name")).alias("Title"),
        F.col("sku").alias("Variant SKU"),
        blank_for_variation(F.col("description")).alias("Body (HTML)"),
        blank_for_variation(C.attribute_value("Manufacturer")).alias("Vendor"),
        blank_for_variation(import_tags()).alias("Tags"),
        published_flag().alias("Published"),
        option_name().alias("Option1 Name"),
        option_value().alias("Option1 Value"),
        F.col("regular_price").alias("Variant Price"),
        F.col("sale_price").alias("Variant Compare At Price"),
        taxable_flag().alias("Variant Taxable"),
        blank_for_variation(F.col("images")).alias("Image Src"),
        blank_unless_variation(F.col("images")).alias("Variant Image"),
        grams().alias("Variant Grams"),
    )


def add_merge_key(df: DataFrame) -> DataFrame:
    """Handle + '-' + the option value's text before its first comma (untrimmed)."""
    first_option = F.substring_index(F.coalesce(F.col("Option1 Value"), F.lit("")), ",", 1)
    return df.withColumn("merge_key", F.concat(F.col("Handle"), F.lit("-"), first_option))


def collapse_variants(mapped: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Fold rows sharing a merge key into one.

    Rows are ordered by type then SKU (nulls last) then id. Product-level fields take
    the first non-null value in that order and variant fields the last non-null one.
    ``min_by``/``max_by`` with the order key nulled where the value is null pick
    those values in one aggregate that is partially combined before the shuffle.
    """
    order = F.struct(F.col("_type").isNull(), F.col("_type"), F.col("_sku").isNull(),
                     F.col("_sku"), F.col("_id"))
    value_cols = [c for c in mapped.columns if c not in ("merge_key", "_id", "_type", "_sku", *within)]
    aggs = []
    for c in value_cols:
        keyed = F.when(F.col(c).isNotNull(), order)
        pick = F.min_by(F.col(c), keyed) if c in FIRST_ROW_FIELDS else F.max_by(F.col(c), keyed)
        aggs.append(pick.alias(c))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    return mapped.groupBy(*within, "merge_key").agg(*aggs)


def add_constant_fields(df: DataFrame) -> DataFrame:
    consts = {
        "Variant Requires Shipping": F.lit("TRUE"),
        "Variant Inventory Policy": F.lit("continue"),
        "Variant Fulfillment Service": F.lit("manual"),
        "Variant Weight Unit": F.lit("lb"),
    }
    consts.update({c: F.lit(None).cast("string") for c in PRODUCT_EMPTY_COLUMNS})
    return df.withColumns(consts)


def finish_products(folded: DataFrame) -> DataFrame:
    """Image position, namespace-free SKU and constant columns of folded rows."""
    out = folded.withColumn("Image Position", image_position(F.col("Image Src")))
    out = out.withColumn("Variant SKU", C.short_sku("Variant SKU"))
    return add_constant_fields(out)


def check_template(columns: Sequence[str], known: Sequence[str] = PRODUCT_COLUMNS) -> list[str]:
    """Validate a template header before any rows are processed."""
    cols = list(columns)
    unknown = [c for c in cols if c not in set(known)]
    if unknown:
        raise ValueError(f"template has columns the product import does not produce: {unknown}")
    missing = [c for c in PRODUCT_REQUIRED_COLUMNS if c not in cols]
    if missing:
        raise ValueError(f"template lacks required columns: {missing}")
    return cols


def conform_to_template(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in check_template(columns)])


def product_order(within: Sequence[str] = ()) -> list[Column]:
    """Handle ascending, titled row first within a handle, then by merge key."""
    return [*[F.col(c).asc() for c in within], F.col("Handle").asc_nulls_last(),
            F.col("Title").desc_nulls_last(), F.col("merge_key").asc()]


def order_products(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return df.orderBy(*product_order(within))


def fold_products(rows_with_parents: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Folded, finished import rows (all product columns plus ``merge_key``).

    Orphans (no parent handle) are dropped, fields are mapped and parents fold with
    their first variation.
    """
    kept = rows_with_parents.where(F.col("parent_handle").isNotNull())
    mapped = add_merge_key(map_product_fields(kept, within))
    return finish_products(collapse_variants(mapped, within))


def build_products(rows_with_parents: DataFrame, template: Sequence[str] = PRODUCT_COLUMNS,
                   ordered: bool = True) -> DataFrame:
    """Product import table from English lines carrying ``parent_handle``, in the
    template's columns (checked before any row is read)."""
    cols = check_template(template)
    finished = fold_products(rows_with_parents)
    if ordered:
        finished = order_products(finished)
    return conform_to_template(finished, cols)
