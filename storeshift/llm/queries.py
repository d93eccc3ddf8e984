"""Corpus jobs over the tables ``documents``, ``benchmark`` and ``pages`` of a data folder.

Each function takes ``(spark, data_dir)``, applies one operator to the whole table and
returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.llm import (class_lm, collocations, decontaminate, exact_dedup, language_id, license_scan, line_dedup,
                            mixing, near_duplicates, secret_scan, sharding, spelling_variants, url_filter)

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, sources flattened as far as 4 epochs of any source allow."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), max_epochs=4.0)
    return mixed.select("doc.doc_id", "doc.source", "n_tokens", "epoch", "weight", "position")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts of the strong kinds."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: ~s["weak"])
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in each document, and whether they make up 5% of its words."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """At least a twentieth of the words, and one at least, stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document, among those with equal text."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, shards nearly equal in bytes."""
    return shard_table(_table(spark, data_dir, "documents"))


def shard_table(docs: DataFrame) -> DataFrame:
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    found = near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def license_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, from fixed phrases and from text blocks that match a template."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    labels = F.concat("phrases.label", "blocks.label")
    best = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        _listed(F.col("phrases.label")).alias("base_labels"), _listed(labels).alias("labels"), best.alias("score"))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the class model and under a unigram model."""
    return class_lm.score_texts(_table(spark, data_dir, "documents"), held_out(7, 2)).withColumnRenamed(
        "unigram_score", "base_score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    model = language_id.fit_documents(docs.where(~F.col("held_out")))
    judged = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def held_out(folds: int, fold: int) -> Column:
    """Whether the document is in the fold that training leaves out; without an id it is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trees that learned from the rules."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to others that share them, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most beyond chance."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent word that it is probably a slip of."""
    return spelling_variants.spelling_variants(_table(spark, data_dir, "documents"))
