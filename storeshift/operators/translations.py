"""Translation pairs between base-language products and their localized copies.

A localized copy's SKU is the base SKU with a locale marker (``_fr``) inserted; the
pairing strips every marker occurrence and matches the base SKU exactly. Pairs feed
a translation import as ``source``/``target`` rows: titles as they are, descriptions
wrapped as paragraphs, then de-duplicated and cleaned (entities decoded, double
spaces squeezed once), in that order, so cleanup can leave repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.functions.text import clean_translation_text, wrap_paragraph
from storeshift.operators.checks import guard


def pair_locales(lines: DataFrame, marker: str = C.LOCALE_MARKER,
                 within: Sequence[str] = ()) -> DataFrame:
    """Every (base line, localized line) pair whose SKUs match once markers are removed.

    ``within`` adds keys both sides must share (``blog_id`` to pair within a site).
    Lines without SKU take no part. Output: ``en_id, fr_id, sku, en_name, fr_name,
    en_description, fr_description`` plus the ``within`` keys.
    """
    with_sku = lines.where(F.col("sku").isNotNull())
    english, french = with_sku.where(~C.is_localized(marker)), with_sku.where(C.is_localized(marker))
    en = english.select(*within, F.col("id").alias("en_id"), F.col("sku").alias("_key"),
                        F.col("sku"), F.col("name").alias("en_name"),
                        F.col("description").alias("en_description"))
    fr = french.select(*within, F.col("id").alias("fr_id"), C.base_sku(marker).alias("_key"),
                       F.col("name").alias("fr_name"), F.col("description").alias("fr_description"))
    return en.join(fr, [*within, "_key"], "inner").drop("_key")


def _missing_name() -> Column:
    return F.concat(F.lit("translation pair with a missing name, sku="), F.col("sku"))


def description_pairs(pairs: DataFrame) -> DataFrame:
    """Paragraph-wrapped descriptions of pairs where both descriptions exist."""
    keys = [c for c in pairs.columns if c in ("blog_id", "en_id", "fr_id")]
    both = pairs.where(F.col("en_description").isNotNull() & F.col("fr_description").isNotNull())
    return both.select(*keys, wrap_paragraph("en_description").alias("source"),
                       wrap_paragraph("fr_description").alias("target"))


def _titles_and_descriptions(pairs: DataFrame, source_title: Column) -> DataFrame:
    """``source, target`` of titles and wrapped descriptions, from one pass; pairs with a null side are left out."""
    keys = [c for c in pairs.columns if c == "blog_id"]
    titles = F.struct(source_title.alias("source"), F.col("fr_name").alias("target"))
    bodies = F.struct(wrap_paragraph("en_description").alias("source"), wrap_paragraph("fr_description").alias("target"))
    return pairs.select(*keys, F.inline(F.array(titles, bodies))).where("source is not null and target is not null")


def glossary(pairs: DataFrame) -> DataFrame:
    """One French text for each cleaned English text of a site: ``blog_id, source, target, pairs, targets``.

    ``target`` is the text that most pairs have, on a tie the smallest by code point. ``pairs``
    counts the pairs of the source, ``targets`` the different texts among them. Titles with a
    missing name are left out.
    """
    cleaned = _titles_and_descriptions(pairs, F.col("en_name")).select(
        "blog_id", clean_translation_text("source").alias("source"), clean_translation_text("target").alias("target"))
    counted = cleaned.groupBy("blog_id", "source", "target").agg(F.count("*").alias("n"))
    return counted.groupBy("blog_id", "source").agg(
        F.min(F.struct(-F.col("n"), "target")).alias("best"), F.sum("n").alias("pairs"), F.count("*").alias("targets")).select(
        "blog_id", "source", "best.target", "pairs", "targets")


def translation_import(pairs: DataFrame) -> DataFrame:
    """Title and description pairs together, de-duplicated, then cleaned.

    Both come from one pass over ``pairs``. A null name fails the job, naming the SKU; a pair
    with a missing description gives its titles only.
    """
    keys = [c for c in pairs.columns if c == "blog_id"]
    missing = F.col("en_name").isNull() | F.col("fr_name").isNull()
    both = _titles_and_descriptions(pairs, guard(F.col("en_name"), missing, _missing_name()))
    return both.dropDuplicates([*keys, "source", "target"]).select(
        *keys, clean_translation_text("source").alias("source"), clean_translation_text("target").alias("target"))
