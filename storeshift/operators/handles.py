"""Product handles: slugs, numbering of repeated slugs, parent lookup through SKUs.

A handle is the URL key of a product in the new shop. It is the slug of the product
name; when several lines share a slug, each gets its 1-based rank appended with no
separator (``mug1``, ``mug2``), ranked by row type, SKU and id. A variation takes the
handle of its parent: the non-variation line whose SKU equals the text before the
variation's first hyphen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.functions.text import slugify
from storeshift.operators.checks import guard
from storeshift.operators.ranking import catalog_order, number_within
from storeshift.session import stage_table


def add_slug(df: DataFrame, source: str = "name") -> DataFrame:
    return df.withColumn("slug", slugify(source))


def number_duplicate_slugs(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``handle`` = slug, with the rank appended when the slug occurs more than once.

    ``within`` numbers separately per value of those columns (``["blog_id"]`` per site).
    """
    ranked = number_within(df, [*within, "slug"], catalog_order(),
                           rank_col="_slug_rank", size_col="_slug_rows")
    handle = F.when(F.col("_slug_rows") > 1,
                    F.concat(F.col("slug"), F.col("_slug_rank").cast("string"))).otherwise(F.col("slug"))
    return ranked.withColumn("handle", handle).drop("_slug_rank", "_slug_rows")


def keep_handles(rows: DataFrame, imported: DataFrame) -> DataFrame:
    """Add ``handle`` to rows with a slug: the one in ``imported`` (id, handle), if there is one.

    A new product gets its slug if no other product has or wants it, else its id is appended,
    again if need be, until no other product has or wants that either.
    """
    imported = imported.select("id", F.col("handle").alias("_kept"))
    found = rows.join(imported, "id", "left")
    new = rows.select("id", "slug").join(imported, "id", "left_anti")
    wanted = new.groupBy("slug").agg(F.count(F.lit(1)).alias("_new"))
    taken = imported.select(F.col("_kept").alias("slug"), F.lit(True).alias("_taken")).distinct()
    asked = new.join(wanted, "slug", "left").join(taken, "slug", "left")
    free = F.coalesce((F.col("_new") == 1) & F.col("_taken").isNull(), F.lit(False))
    fresh = stage_table(asked.select("id", free.alias("_free"), F.when(free, F.col("slug")).otherwise(
        F.concat_ws("-", "slug", "id")).alias("_fresh")), "new-handles")
    # Two appended ids never give one handle, so only other products' slugs and handles can be in the way.
    held = imported.select(F.col("_kept").alias("_fresh")).unionByName(new.select(F.col("slug").alias("_fresh"))).distinct()
    while not (clashing := fresh.where(~F.col("_free")).join(held, "_fresh", "left_semi")).isEmpty():
        longer = clashing.select("id", F.concat_ws("-", "_fresh", "id").alias("_longer"))
        fresh = stage_table(fresh.join(longer, "id", "left").select(
            "id", "_free", F.coalesce("_longer", "_fresh").alias("_fresh")), "new-handles")
    return found.join(fresh.drop("_free"), "id", "left").withColumn("handle", F.coalesce("_kept", "_fresh")).drop("_kept", "_fresh")


def duplicate_slugs(df: DataFrame) -> DataFrame:
    """Rows whose slug is shared with another row (before numbering)."""
    counts = df.groupBy("slug").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(counts.select("slug"), "slug", "left_semi")


def parent_table(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(parent SKU, parent handle, parent id) of every non-variation row with a SKU.

    One row per SKU; a SKU held by two parents fails the job, naming the SKU, because
    its variations could not be attached to one product.
    """
    parents = rows.where(~C.is_variation() & F.col("sku").isNotNull())
    grouped = parents.groupBy(*within, F.col("sku").alias("parent_sku")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("handle").alias("_h"), F.min("id").alias("parent_id"))
    msg = F.concat(F.lit("SKU held by more than one parent product: "), F.col("parent_sku"))
    return grouped.select(*within, "parent_sku", guard(F.col("_h"), F.col("_n") > 1, msg).alias("parent_handle"), "parent_id")


def attach_parent_handles(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``parent_key``, ``parent_handle`` and ``parent_id`` (null when no parent matches).

    Every row, parents included, looks itself up by the SKU text before its first
    hyphen, so a parent whose own SKU has a hyphen misses itself. The lookup is an
    equi-join on the parent SKU; the planner broadcasts the parent table only when its
    measured size allows, and adaptive execution splits the partition of a parent
    with very many variations.
    """
    keyed = rows.withColumn("parent_key", C.parent_key())
    parents = parent_table(rows, within).withColumnRenamed("parent_sku", "parent_key")
    return keyed.join(parents, [*within, "parent_key"], "left")


def line_handles(english: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``id, type, sku, slug, handle`` of the lines that the product import works on: those with attributes.

    Needs ``id, type, sku, name, attributes``. Handles are numbered on these few columns alone.
    """
    rows = add_slug(english.where(C.has_attributes())).select(*within, "id", "type", "sku", "slug")
    return number_duplicate_slugs(rows, within)


def with_handles(lines: DataFrame, handles: DataFrame) -> DataFrame:
    """Whole lines with what ``handles`` knows about each id; other lines are dropped."""
    return lines.join(handles.drop(*[c for c in lines.columns if c != "id"]), "id")
