"""Stages of the corpus pipeline: each applies one operator and keeps what it lets through.

A stage takes ``(spark, docs, data_dir)`` and returns rows with the columns of ``docs``;
the last one returns the shard and place of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeshift.llm import decontaminate, language_id, mixing, near_duplicates, queries

#: How often the mixture may repeat the smallest source.
MIX_EPOCHS = 2.0

#: Texts are near duplicates if their sets of 5-word shingles have a Jaccard similarity of 80 percent.
SHINGLE_WORDS = 5
SIMILARITY = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, because they hold no letter."""
    model = language_id.fit_documents(docs)
    if model is None:
        # No document names its language, so there is nothing to learn from.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.language_of(docs["text"], model)["lang"] != language_id.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=SHINGLE_WORDS, similarity=SIMILARITY)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.drop_documents(docs, items, queries.is_contaminated())


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources; every document is kept at least once."""
    return mixing.mix_sources(docs, max_epochs=MIX_EPOCHS).select("doc.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.shard_table(docs)
