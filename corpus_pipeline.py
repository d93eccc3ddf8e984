"""The corpus pipeline: from raw documents to sharded training data.

``STAGES`` lists the stages in order. Each takes the documents that the stage before
it kept; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeshift.llm import stages
from storeshift.session import stage_table

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_to_weights),
    ("sharding", stages.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
