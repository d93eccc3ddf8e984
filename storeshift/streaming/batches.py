"""Micro-batch folders: idempotent per-batch writes and merged reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeshift.sources.csv_files import path_exists


def batch_writer(folder: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``folder/batch=<id>``.

    A rerun of the same batch id overwrites its own folder, which makes the write
    exactly-once together with the query checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")
    return write


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All written micro-batches with their ``batch`` number (empty if none yet)."""
    full = StructType(list(schema.fields)).add("batch", "long")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
