"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Every record hashes into one of a few thousand slots, and that never changes. A small
map says which shard holds each slot. Balancing shards, or adding one, edits the map
and moves only the slots whose entry changed. Maps are stored one folder per version,
so a reader can tell which layout a shard was written with.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeshift.session import scratch_dir, stage_table

SLOTS = 8192

#: What a record takes besides its text.
RECORD_BYTES = 8


def to_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` per row.

    The slot hashes the id and the text's checksum, so rows without an id spread as well.
    A null text has size 8 and checksum 0, like an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(rows: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot, as a list with one entry per slot."""
    sizes = [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():
        sizes[r["virtual_slot"]] = r["size"]
    return sizes


def balanced_map(sizes: list[int], shards: int) -> list[int]:
    """Shard of each slot: the largest slot left goes to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    owner = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(heap)
        owner[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    return owner


def rebalanced_map(owner: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a map for new slot sizes or more shards, moving few slots.

    Shards above the mean give slots to the emptiest shard, the largest first, as long
    as the move doesn't make the receiver larger than the mean. ``shards`` must be at
    least the number of shards that the map uses.
    """
    owner = list(owner)
    if shards <= max(owner, default=0):
        raise ValueError(f"the map uses shard {max(owner)}; it can't shrink to {shards} shards")
    held = [0] * shards
    for slot, shard in enumerate(owner):
        held[shard] += sizes[slot]
    mean = sum(sizes) / shards
    heap = [(h, shard) for shard, h in enumerate(held) if h < mean]
    heapq.heapify(heap)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        giver = owner[slot]
        if not heap or not sizes[slot] or held[giver] - sizes[slot] < mean:
            continue
        have, taker = heap[0]
        if have + sizes[slot] <= mean:
            owner[slot] = taker
            held[giver] -= sizes[slot]
            held[taker] += sizes[slot]
            heapq.heapreplace(heap, (held[taker], taker))
    return owner


def map_table(spark: SparkSession, owner: list[int]) -> DataFrame:
    """The map as a table ``virtual_slot, shard`` with one row per slot."""
    return (spark.range(1)
            .select(F.posexplode(F.split(F.lit(",".join(map(str, owner))), ",")).alias("virtual_slot", "shard"))
            .select("virtual_slot", F.col("shard").cast("int").alias("shard")))


def save_map(spark: SparkSession, folder: str, version: int, owner: list[int]) -> None:
    """Store a new version of the map; a version that exists is never overwritten."""
    map_table(spark, owner).coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
    return [r["shard"] for r in rows]


def assign_shards(docs: DataFrame, shards: int, map_folder: str | None = None, slots: int = SLOTS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row in a shard so that the shards hold nearly equal numbers of bytes.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, position``; ``position``
    numbers the rows of a shard from 0 without gaps. The map is stored as version 0
    under ``map_folder``, or under the cluster's checkpoint folder. Repeated rows keep
    their own positions; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = stage_table(to_slots(docs, id_col, text_col, slots), "sharding")
    folder = map_folder or scratch_dir(spark, "slot-map")
    save_map(spark, folder, 0, balanced_map(slot_sizes(rows, slots), shards))
    owners = spark.read.parquet(f"{folder}/version=0")

    # A row's position is its rank in its slot plus the rows of the shard's earlier slots.
    # The second window sees one row per slot, whatever the size of the input.
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(owners), "virtual_slot")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    offsets = counts.select("virtual_slot", "shard", before.alias("before"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("rank", rank).join(F.broadcast(offsets), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("before") + F.col("rank") - 1).alias("position")))


def write_shards(docs: DataFrame, owner: list[int], folder: str, files_per_shard: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents under ``folder`` with one sub-folder ``shard=N`` for each shard.

    Slots keep together, and each shard is written by ``files_per_shard`` tasks.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_id"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("crc"))
    slot = F.pmod(F.xxhash64("doc_id", "crc"), F.lit(len(owner))).cast("int")
    placed = rows.withColumn("virtual_slot", slot).join(F.broadcast(map_table(docs.sparkSession, owner)),
                                                        "virtual_slot")
    (placed.repartition((max(owner) + 1) * files_per_shard, "shard", F.col("virtual_slot") % files_per_shard)
     .select("doc.*", "shard").write.partitionBy("shard").parquet(folder))
