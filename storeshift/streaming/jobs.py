"""Streaming jobs over catalog change exports and site memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storeshift.functions.time import utc_week
from storeshift.operators.customers import build_customers
from storeshift.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, SITE_USERS_SCHEMA
from storeshift.sources import tables
from storeshift.sources.csv_files import path_exists
from storeshift.streaming.batches import batch_writer, read_batches


def _start(stream_writer, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    w = stream_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


# --- current catalog: upsert by id, newest exported_at wins ---------------------------

def seed_catalog_store(snapshot: DataFrame, store: str) -> None:
    """Write the snapshot (newest line per id) as the store's base table, once."""
    spark = snapshot.sparkSession
    base = f"{store.rstrip('/')}/base"
    if path_exists(spark, f"{base}/_SUCCESS"):
        return
    tables.newest_per_key(snapshot.select(*CATALOG_COLUMNS), ["id"], "exported_at") \
        .write.mode("overwrite").parquet(base)


def start_catalog_upserts(changes: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Apply streamed change lines to the store.

    Each micro-batch is reduced to its newest line per id and written to its batch
    folder. Because "newest exported_at wins" is order-independent and idempotent,
    late lines, repeats and replayed batches all leave the same current table.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        return tables.newest_per_key(batch.select(*CATALOG_COLUMNS), ["id"], "exported_at")
    writer = changes.writeStream.foreachBatch(batch_writer(f"{store.rstrip('/')}/changes", prepare))
    return _start(writer, checkpoint, available_now, interval)


def current_catalog_table(spark: SparkSession, store: str) -> DataFrame:
    """The current catalog: newest line per id over the base table and all batches."""
    base = spark.read.schema(CATALOG_SCHEMA).parquet(f"{store.rstrip('/')}/base")
    changes = read_batches(spark, f"{store.rstrip('/')}/changes", CATALOG_SCHEMA).drop("batch")
    return tables.newest_per_key(base.unionByName(changes), ["id"], "exported_at")


def compact_catalog_store(spark: SparkSession, store: str, new_store: str) -> str:
    """Fold all batches into a new store whose base is the current table."""
    current_catalog_table(spark, store).write.mode("overwrite").parquet(f"{new_store.rstrip('/')}/base")
    return new_store


# --- weekly change counts --------------------------------------------------------------

WEEKLY_COUNT_SCHEMA = T.StructType([
    T.StructField("blog_id", T.LongType()),
    T.StructField("week_start", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("lines", T.LongType()),
])


def line_fingerprint(columns=CATALOG_COLUMNS):
    """SHA-256 of a line's full content: equal lines, and only those, share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def start_weekly_change_counts(changes: DataFrame, store: str, checkpoint: str,
                               available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Count distinct change lines per (site, week, product) as lines stream in.

    Repeats are dropped by a streaming de-duplication on (id, exported_at, content
    hash) that keeps no watermark, so a late line is never dropped and a repeat in a
    later batch is still recognised. The per-(site, week, id) counts are a streaming
    aggregation in update mode: every batch emits the new totals of the keys it
    touched, including past weeks.
    """
    distinct = changes.withColumn("_line", line_fingerprint()) \
        .dropDuplicates(["id", "exported_at", "_line"])
    counts = distinct.groupBy("blog_id", utc_week("exported_at").alias("week_start"), "id") \
        .agg(F.count(F.lit(1)).alias("lines"))
    writer = counts.writeStream.outputMode("update") \
        .foreachBatch(batch_writer(f"{store.rstrip('/')}/counts"))
    return _start(writer, checkpoint, available_now, interval)


def weekly_change_counts(spark: SparkSession, store: str) -> DataFrame:
    """Lines and distinct products per (site, week) from the newest totals per key."""
    batches = read_batches(spark, f"{store.rstrip('/')}/counts", WEEKLY_COUNT_SCHEMA)
    latest = batches.groupBy("blog_id", "week_start", "id").agg(F.max_by("lines", "batch").alias("lines"))
    return latest.groupBy("blog_id", "week_start").agg(F.sum("lines").alias("lines"),
                                                      F.count(F.lit(1)).alias("products"))


# --- customer import from streamed memberships ----------------------------------------

MEMBER_SCHEMA = T.StructType([f for f in SITE_USERS_SCHEMA.fields if f.name in ("user_id", "blog_id", "email")])


def start_membership_stream(memberships: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Land each new (site, user) membership once; repeated rows add nothing."""
    members = memberships.select("user_id", "blog_id", "email").dropDuplicates(["blog_id", "user_id"])
    writer = members.writeStream.outputMode("append") \
        .foreachBatch(batch_writer(f"{store.rstrip('/')}/members"))
    return _start(writer, checkpoint, available_now, interval)


def streamed_customers(spark: SparkSession, store: str, profiles: DataFrame,
                       countries: DataFrame, states: DataFrame) -> DataFrame:
    """Customer import rows of every landed membership, with the given profiles."""
    members = read_batches(spark, f"{store.rstrip('/')}/members", MEMBER_SCHEMA).drop("batch") \
        .dropDuplicates(["blog_id", "user_id"])
    return build_customers(members, profiles, countries, states, keys=("blog_id", "user_id"))
