"""Catalog cleaning and attribute reshaping.

A catalog line is a product (``simple`` or ``variable``), a ``variation`` of a
variable product, or a localized copy of either, marked in its SKU. Attributes arrive
as numbered name/value slots, packed into one ``attributes`` column; these operators unpivot,
pivot and inventory them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.operators.checks import guard


def split_by_locale(df: DataFrame, marker: str = C.LOCALE_MARKER) -> tuple[DataFrame, DataFrame]:
    """(base-language lines, localized lines). A null SKU is base language."""
    flag = C.is_localized(marker)
    return df.where(~flag), df.where(flag)


def english_rows(lines: DataFrame, marker: str = C.LOCALE_MARKER) -> DataFrame:
    """Valid base-language lines: no locale marker, missing name as 'nan', no '#REF!' name."""
    base = lines.where(~C.is_localized(marker)).withColumn("name", C.filled_name())
    return base.where(~C.has_ref_error(F.col("name")))


def french_rows(lines: DataFrame, marker: str = C.LOCALE_MARKER) -> DataFrame:
    """Localized lines with the base SKU they translate."""
    return lines.where(C.is_localized(marker)).withColumn("base_sku", C.base_sku(marker))


def with_attributes(df: DataFrame) -> DataFrame:
    """Keep lines with at least one complete attribute (a line with none is dropped)."""
    return df.where(C.has_attributes())


def attribute_long(lines: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per (line, complete slot): ``slot``, ``key``, ``value``, unchanged. No shuffle."""
    return lines.select(*keep, F.inline("attributes")).withColumnRenamed("name", "key")


def attribute_wide(lines: DataFrame, keys: dict[str, str]) -> DataFrame:
    """One row per line with attributes, one column per attribute key.

    ``keys`` maps an output column to the exact attribute name it reads. All attributes of a
    line sit on that line, so the pivot is a row-wise projection and needs no
    shuffle. A line naming one key twice fails the job.
    """
    repeated = C.repeated_attribute()
    msg = F.concat(F.lit("attribute key repeated in one line: id="), F.col("id").cast("string"),
                   F.lit(" key="), repeated)
    return with_attributes(lines).select(guard(F.col("id"), repeated.isNotNull(), msg).alias("id"),
                                         *[C.attribute_value(k).alias(out) for out, k in keys.items()])


def attribute_keys(lines: DataFrame) -> list[str]:
    """All attribute names that occur, sorted: the columns of a table with one for each."""
    names = lines.select(F.explode("attributes.name").alias("key")).distinct()
    return sorted(r["key"] for r in names.collect())


def attribute_key_inventory(lines: DataFrame) -> DataFrame:
    """Per site and attribute name: number of distinct lines that have it."""
    per_line = lines.select("blog_id", "id", F.explode(F.array_distinct("attributes.name")).alias("key"))
    return per_line.groupBy("blog_id", "key").agg(F.count(F.lit(1)).alias("products"))
