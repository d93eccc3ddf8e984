"""Streaming sources over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeshift.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder or a glob) in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one export table of a data folder (the table's file or its folder of parts)."""
    path = table_path(data_dir, name)
    return file_stream(spark, path + "*", schema, max_files_per_trigger,
                       base_path=data_dir.rstrip("/"))
