"""Translation jobs: pairs of English products and their French copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.functions import catalog as C
from storeshift.operators import translations as T
from storeshift.sources import tables

PAIR_COLUMNS = ["id", "blog_id", "type", "sku", "name", "description"]


def site_pairs(spark: SparkSession, data_dir: str, blog_id: int) -> DataFrame:
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS, blog_id=blog_id)
    return T.pair_locales(lines)


def translation_pairs(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Cleaned source/target title and description pairs of one site."""
    return T.translation_import(site_pairs(spark, data_dir, blog_id))


def translation_pairs_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translation pairs of every site in one run; lines pair only within their site."""
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS)
    return T.translation_import(T.pair_locales(lines, within=["blog_id"]))


def translation_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most used French text of every English title and description, per site, so that equal texts are translated alike."""
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS)
    return T.glossary(T.pair_locales(lines, within=["blog_id"]))


def translation_pairs_after_sync(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Translation pairs of one site rebuilt from the current (synced) catalog."""
    return T.translation_import(T.pair_locales(tables.current_catalog(spark, data_dir, blog_id, PAIR_COLUMNS)))


def description_pairs(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Paragraph-wrapped description pairs of one site, before any text cleanup."""
    return T.description_pairs(site_pairs(spark, data_dir, blog_id)) \
        .select("en_id", "fr_id", "source", "target")


def translation_title_pairs(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """Raw English-to-French title pairs of one site, for review by translators."""
    return site_pairs(spark, data_dir, blog_id).select(
        "en_id", "fr_id", F.col("en_name").alias("source"), F.col("fr_name").alias("target"))


def _french_bases(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.where(C.is_localized()).select(*keys, C.base_sku().alias("_base")).distinct()


def untranslated_products(spark: SparkSession, data_dir: str, blog_id: int = 1) -> DataFrame:
    """English products and parents of a site without any French copy."""
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS, blog_id=blog_id) \
        .where(F.col("sku").isNotNull())
    english = lines.where(~C.is_localized() & ~C.is_variation())
    bases = _french_bases(lines, [])
    missing = english.join(bases, english["sku"] == bases["_base"], "left_anti")
    return missing.select("id", "sku", "name")


def orphan_french_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """French copies that match no English line of their site."""
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS).where(F.col("sku").isNotNull())
    french = lines.where(C.is_localized()).withColumn("base_sku", C.base_sku())
    english = lines.where(~C.is_localized()).select(F.col("blog_id").alias("_b"),
                                                     F.col("sku").alias("_sku")).distinct()
    cond = (french["blog_id"] == english["_b"]) & (french["base_sku"] == english["_sku"])
    return french.join(english, cond, "left_anti").select("id", "blog_id", "sku", "base_sku", "name")


def translation_coverage_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: English products, how many have a French copy, French lines, share."""
    lines = tables.catalog_lines(spark, data_dir, PAIR_COLUMNS).where(F.col("sku").isNotNull())
    english = lines.where(~C.is_localized() & ~C.is_variation())
    bases = _french_bases(lines, ["blog_id"]).withColumn("_hit", F.lit(True))
    flagged = english.join(bases, (english["blog_id"] == bases["blog_id"]) &
                           (english["sku"] == bases["_base"]), "left") \
        .select(english["blog_id"], english["id"], F.col("_hit"))
    en_counts = flagged.groupBy("blog_id").agg(
        F.count(F.lit(1)).alias("english"),
        F.count(F.when(F.col("_hit"), 1)).alias("translated"))
    fr_counts = lines.where(C.is_localized()).groupBy("blog_id").agg(F.count(F.lit(1)).alias("french"))
    sites = tables.sites(spark, data_dir).select("blog_id").distinct()
    out = sites.join(en_counts, "blog_id", "left").join(fr_counts, "blog_id", "left")
    english_n = F.coalesce("english", F.lit(0))
    translated_n = F.coalesce("translated", F.lit(0))
    return out.select("blog_id", english_n.alias("english"), translated_n.alias("translated"),
                      F.coalesce("french", F.lit(0)).alias("french"),
                      F.when(english_n > 0, translated_n / english_n).alias("share"))


def translation_memory_suggest(spark: SparkSession, data_dir: str, blog_id: int = 1,
                               threshold: float = 0.6) -> DataFrame:
    """Suggest a French title for each untranslated English product of a site.

    The site's existing English-French title pairs act as a translation memory. Each
    untranslated title is matched to the memory's most similar English title
    (Jaccard of character 3-grams of the lower-cased title, at least ``threshold``)
    and that title's French copy is proposed. Titles are matched once per distinct
    normalized text, so repeated names cost one match.
    """
    from storeshift.operators.similarity import best_matches, char_shingles, title_key
    group = F.lit(blog_id).alias("blog_id")
    pairs = translation_title_pairs(spark, data_dir, blog_id) \
        .where(F.col("source").isNotNull() & F.col("target").isNotNull()) \
        .withColumn("tkey", title_key(F.col("source"))).where(F.col("tkey") != "")
    # one memory entry per distinct English title: the pair with the smallest ids
    memory = pairs.groupBy("tkey").agg(F.min(F.struct("en_id", "fr_id", "source", "target")).alias("m")) \
        .select(group, F.col("m.en_id").alias("mkey"), F.col("m.source").alias("source_title"),
                F.col("m.target").alias("suggested_title"), char_shingles(F.col("tkey")).alias("set"))
    todo = untranslated_products(spark, data_dir, blog_id).where(F.col("name").isNotNull()) \
        .withColumn("tkey", title_key(F.col("name"))).where(F.col("tkey") != "")
    queries = todo.groupBy("tkey").agg(F.min("id").alias("qkey")) \
        .select(group, "qkey", "tkey", char_shingles(F.col("tkey")).alias("set"))
    best = best_matches(queries.drop("tkey"), memory.drop("source_title", "suggested_title"), "blog_id", threshold)
    matched = best.join(queries.select("qkey", "tkey"), "qkey") \
        .join(memory.select("mkey", "source_title", "suggested_title"), "mkey")
    return todo.join(matched, "tkey").select(
        "id", "sku", "name", "suggested_title", F.col("mkey").alias("source_id"), "source_title",
        F.round("similarity", 6).alias("similarity"))
