import zlib
from collections import defaultdict

import pytest

from storeshift.llm.sharding import (assign_shards, balanced_map, load_map, map_table, rebalanced_map, save_map,
                                     slot_sizes, to_slots, write_shards)
from storeshift.session import scratch_dir

from .corpus import make_docs, real_docs


def check_places(rows, docs, shards):
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is not None) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in docs if i is not None)
    places, held = defaultdict(list), [0] * shards
    for r in rows:
        places[r["shard"]].append(r["position"])
        held[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert set(places) <= set(range(shards))
    return held


def test_shards_of_the_documents_table_are_nearly_equal(spark):
    docs = real_docs(spark, scale="sf0.1")
    rows = assign_shards(docs, 24).collect()
    held = check_places(rows, [(r["doc_id"], r["text"]) for r in docs.collect()], 24)
    assert max(held) < 1.01 * sum(held) / 24 and min(held) > 0.99 * sum(held) / 24


def test_odd_rows(spark):
    texts = [None, "", "é" * 10, "x" * 100_000, "same", "same"] + ["filler text"] * 200
    ids = [1, 2, 3, 4, 5, 5] + [None] * 200
    rows = assign_shards(make_docs(spark, texts, ids), 4).collect()
    assert len(rows) == len(texts)
    check_places(rows, list(zip(ids, texts)), 4)
    assert assign_shards(make_docs(spark, []), 4).collect() == []


def test_adding_a_shard_moves_rows_only_into_it(spark):
    sizes = slot_sizes(to_slots(real_docs(spark)))
    old = balanced_map(sizes, 8)
    new = rebalanced_map(old, sizes, 9)
    assert {b for a, b in zip(old, new) if a != b} == {8}
    held = [sum(s for s, o in zip(sizes, new) if o == shard) for shard in range(9)]
    assert max(held) < 1.1 * sum(held) / 9
    with pytest.raises(ValueError):
        rebalanced_map(new, sizes, 8)


def test_map_versions_and_written_shards(spark):
    docs = real_docs(spark, scale="sf0.001")
    folder = scratch_dir(spark, "test-maps")
    owner = balanced_map(slot_sizes(to_slots(docs, slots=64), 64), 3)
    save_map(spark, folder, 0, owner)
    save_map(spark, folder, 1, [0] * 64)
    assert load_map(spark, folder, 0) == owner and load_map(spark, folder, 1) == [0] * 64
    assert map_table(spark, owner).count() == 64
    write_shards(docs, owner, f"{folder}/shards", files_per_shard=2)
    back = spark.read.parquet(f"{folder}/shards")
    assert sorted(map(tuple, back.drop("shard").collect())) == sorted(map(tuple, docs.collect()))
    expected = to_slots(docs, slots=64).join(map_table(spark, owner), "virtual_slot").select("doc_id", "shard")
    assert sorted(map(tuple, back.select("doc_id", "shard").collect())) == sorted(map(tuple, expected.collect()))
