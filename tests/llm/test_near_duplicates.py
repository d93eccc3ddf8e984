import pickle
import random
from itertools import combinations

import numpy as np

from storeshift.llm import near_duplicates
from storeshift.llm.near_duplicates import drop_near_duplicates, near_duplicate_components

from .corpus import make_docs, real_docs, space_words


def shingle_set(text, width=4):
    words = space_words(text)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def recount(docs, width=4, percent=85):
    """Smallest id of each row's component, from all pairs."""
    sets = [shingle_set(t, width) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[root(i)] = min((x for x in (least.get(root(i)), doc_id) if x is not None), default=None)
    return sorted(((d, len(sets[i]), least[root(i)]) for i, (d, _) in enumerate(docs)), key=str)


def found(docs, **options):
    rows = near_duplicate_components(docs, **options).select("doc_id", "n_shingles", "component_id").collect()
    return sorted(map(tuple, rows), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    rng = random.Random(4)
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    texts = [edited(rng, base, rng.choice((0, 1, 2, 3, 5))) for _ in range(150)]          # chains of near copies
    texts += [" ".join(base[:k]) for k in range(100, 150, 3)]                             # one text cut at many places
    texts += [" ".join([*base[:40], *[f"x{rng.randrange(10**6)}" for _ in range(60)]]) for _ in range(30)]
    texts += [None, "", " \n", "one", "ONE", "one two three", "one two three four", "É é", "é é", "w " * 30_000, "w w w w w"]
    return texts


def test_components_equal_all_pairs(spark, monkeypatch):
    texts = corpus()
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[0]), (None, "alone here")]
    docs = make_docs(spark, [t for _, t in rows], [i for i, _ in rows])
    expected = recount(rows)
    assert found(docs.selectExpr("*", "1 as row", "2 as n", "3 as c")) == expected
    # More rounds with leaders before the last comparison give the same.
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ROW", 0)
    assert found(docs) == expected


def test_components_with_wider_shingles_and_a_lower_similarity(spark):
    texts = corpus()
    assert found(make_docs(spark, texts), shingle_words=5, similarity=80) == recount([*enumerate(texts)], 5, 80)


def test_edited_copies_of_one_text_are_compared_with_it_and_not_with_each_other(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base), *[edited(rng, base, 1 + i % 8) for i in range(400)]]
    compared, linked = [], near_duplicates._linked

    def counted(docs, pairs, *rest):
        compared.append(pairs.count())
        return linked(docs, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    assert found(make_docs(spark, texts)) == recount([*enumerate(texts)])
    assert 0 < sum(compared) < 3 * len(texts)


def test_a_small_table_takes_few_jobs(spark):
    # Each job leaves threads and plans behind in the driver, which add up when several tables are cleaned in one session.
    rng = random.Random(7)
    base = [f"w{i}" for i in range(60)]
    docs = make_docs(spark, [edited(rng, base, i % 3) for i in range(20)])
    spark.sparkContext.setJobGroup("few-jobs", "near duplicates of a small table")
    try:
        drop_near_duplicates(docs).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")) < 165


def test_both_sides_of_the_last_comparison_share_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", -1)
    tokens = near_duplicates.stage_table(spark.range(40).selectExpr("id g", "0 at", "id % 4 token"), "test-tokens")
    units = near_duplicates.stage_table(spark.range(40).selectExpr(
        "id unit", "id g", "20L n", "1L shared", "0 common", "id comp", "array_repeat(id, 8) sketch"), "test-units")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = near_duplicates._open_rows(tokens, units)[0]
        plan = near_duplicates._cross_pairs(rows, 85)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert any("sketch" in line and "token" in line for line in reused), plan


def test_texts_reach_python_workers_in_small_batches(spark, monkeypatch):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, sizes, stage = spark.conf.get(key), {}, near_duplicates.stage_table

    def spy(df, purpose):
        sizes[purpose] = int(spark.conf.get(key))
        return stage(df, purpose)

    monkeypatch.setattr(near_duplicates, "stage_table", spy)
    words = [f"w{i}" for i in range(60)]
    found(make_docs(spark, [" ".join(words), " ".join([*words, "more"])]))
    assert sizes["prefixes"] == sizes["shingle-sets"] == near_duplicates.TEXTS_PER_BATCH
    assert spark.conf.get(key) == before


def test_shingle_levels_stay_small_outside_tasks(spark):
    levels = near_duplicates.shingle_levels(make_docs(spark, corpus()), 4)
    assert len(pickle.dumps(levels)) < 1 << 20


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(5)
    for size, edits in ((0, 3), (1, 1), (40, 7), (400, 60), (5000, 900)):
        one = rng.integers(0, 2**64, size, np.uint64)
        two = np.concatenate([one[edits // 2:], rng.integers(0, 2**64, edits, np.uint64)])
        bits = sum(int(x).bit_count() for x in (near_duplicates.sketch(one) ^ near_duplicates.sketch(two)).view(np.uint64))
        assert 0 < bits <= len(np.setxor1d(one, two))


def test_documents_table(spark):
    docs = real_docs(spark, scale="sf0.001")
    assert found(docs) == recount([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_one_row_of_each_component_stays(spark):
    texts = ["a b c d e", "A b c d e", "other words stand here", None, None, "a b c d e"]
    kept = drop_near_duplicates(make_docs(spark, texts, [2, 1, 3, 4, 4, 1])).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4, 4]
    assert drop_near_duplicates(make_docs(spark, [])).collect() == []
