"""Streaming jobs run over a folder of export tables until all present lines are applied.

Each run keeps its store and checkpoint in a fresh folder under the session's
checkpoint root; running the same stream again on an existing folder resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeshift.schemas import CATALOG_SCHEMA, SITE_USERS_SCHEMA
from storeshift.session import scratch_dir
from storeshift.sources import tables
from storeshift.streaming import jobs
from storeshift.streaming.batches import run_to_end
from storeshift.streaming.sources import table_stream


def catalog_change_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Current catalog after streaming every change export into the snapshot."""
    store = store or scratch_dir(spark, "catalog-change-stream")
    jobs.seed_catalog_store(tables.read_table(spark, data_dir, "catalog_rows"), store)
    changes = table_stream(spark, data_dir, "catalog_changes", CATALOG_SCHEMA)
    run_to_end(jobs.start_catalog_upserts(changes, store, f"{store}/_checkpoint"))
    return jobs.current_catalog_table(spark, store)


def change_counts_weekly_stream(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Distinct change lines and products per site and week after the whole stream."""
    store = store or scratch_dir(spark, "change-counts-weekly")
    changes = table_stream(spark, data_dir, "catalog_changes", CATALOG_SCHEMA)
    run_to_end(jobs.start_weekly_change_counts(changes, store, f"{store}/_checkpoint"))
    return jobs.weekly_change_counts(spark, store)


def customer_stream_export(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Customer import rows of every streamed membership, profiles read at the end."""
    store = store or scratch_dir(spark, "customer-stream")
    members = table_stream(spark, data_dir, "site_users", SITE_USERS_SCHEMA)
    run_to_end(jobs.start_membership_stream(members, store, f"{store}/_checkpoint"))
    return jobs.streamed_customers(spark, store, tables.current_profiles(spark, data_dir),
                                   tables.countries(spark, data_dir), tables.states(spark, data_dir))
