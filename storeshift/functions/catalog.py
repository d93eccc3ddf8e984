"""Column expressions for the catalog export's conventions.

SKUs follow ``<namespace>:<base>[-<variant>]`` and a localized copy carries a marker
such as ``_fr`` somewhere in its SKU. Attributes sit in numbered name/value slots, which
readers pack into one ``attributes`` column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCALE_MARKER = "_fr"
REF_ERROR = "#REF!"
MISSING_NAME = "nan"
VARIATION = "variation"
SIMPLE = "simple"
KNOWN_TYPES = ["simple", "variable", "variation"]


def is_localized(marker: str = LOCALE_MARKER, sku: str = "sku") -> Column:
    """True when the SKU contains the locale marker anywhere (literal, case-sensitive).

    A null SKU is not localized.
    """
    return F.coalesce(F.col(sku).contains(marker), F.lit(False))


def base_sku(marker: str = LOCALE_MARKER, sku: str = "sku") -> Column:
    """The SKU with every occurrence of the locale marker removed."""
    return F.replace(F.col(sku), F.lit(marker), F.lit(""))


def parent_key(sku: str = "sku", sep: str = "-") -> Column:
    """SKU text before its first separator ('' for a null SKU)."""
    return F.substring_index(F.coalesce(F.col(sku), F.lit("")), sep, 1)


def is_variation(type_col: str = "type") -> Column:
    """True for variation rows; a null type is not a variation."""
    return F.col(type_col).eqNullSafe(VARIATION)


def is_simple(type_col: str = "type") -> Column:
    return F.col(type_col).eqNullSafe(SIMPLE)


def filled_name(name: str = "name", fill: str = MISSING_NAME) -> Column:
    """A missing product name reads as the text 'nan', as spreadsheet exports do."""
    return F.coalesce(F.col(name), F.lit(fill))


def has_ref_error(c: Column) -> Column:
    return F.coalesce(c.contains(REF_ERROR), F.lit(False))


def packed_attributes(columns: Sequence[str]) -> Column:
    """The complete attribute slots of a line as one array of ``slot, name, value``, in slot order.

    Slots are found among the column names, however many there are; a slot is complete if
    it has both a name and a value.
    """
    slots = sorted(int(m[1]) for m in (re.fullmatch(r"attr_(\d+)_name", c) for c in columns)
                   if m and f"attr_{m[1]}_value" in columns)
    found = [F.when(F.col(f"attr_{n}_name").isNotNull() & F.col(f"attr_{n}_value").isNotNull(),
                    F.struct(F.lit(n).alias("slot"), F.col(f"attr_{n}_name").alias("name"),
                             F.col(f"attr_{n}_value").alias("value"))) for n in slots]
    return F.array_compact(F.array(*found)).cast("array<struct<slot:int,name:string,value:string>>")


def has_attributes() -> Column:
    """True when a line has at least one complete attribute."""
    return F.coalesce(F.size("attributes") > 0, F.lit(False))


def attribute_values(key: str) -> Column:
    """Values of all attributes named ``key`` exactly, as an array."""
    return F.transform(F.filter("attributes", lambda a: a["name"] == F.lit(key)), lambda a: a["value"])


def attribute_value(key: str) -> Column:
    """Value of the first attribute named ``key`` exactly (else null)."""
    return F.get(attribute_values(key), 0)


def repeated_attribute() -> Column:
    """The first attribute name that a line holds twice (else null)."""
    names = F.transform("attributes", lambda a: a["name"])
    return F.get(F.filter(names, lambda name, i: F.array_position(names, name) <= i), 0)


def short_sku(sku: str = "sku", sep: str = ":") -> Column:
    """Second separator-delimited field of the SKU; fails on a SKU without a separator."""
    c = F.col(sku)
    return (F.when(c.isNotNull() & ~c.contains(sep),
                   F.raise_error(F.concat(F.lit("SKU has no namespace separator: "), c)))
            .otherwise(F.get(F.split(c, re.escape(sep)), 1)))
