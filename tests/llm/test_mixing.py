import math
from collections import Counter, defaultdict

import pytest

from storeshift.llm.mixing import find_temperature, mix_sources

from .corpus import make_docs, space_words


def sources(spark, tokens):
    return spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(tokens)], "source string, tokens long")


def weights(tokens, t):
    raw = [(x / sum(tokens)) ** t for x in tokens]
    return [x / sum(raw) for x in raw]


def test_repetition_limit_is_met_exactly(spark):
    tokens = [100_000, 5_000, 1_000]
    found = find_temperature(sources(spark, tokens), max_epochs=4)
    # With every source read at least once, the largest one is read once: (100 : 1) ^ (1 - t) = 4
    assert found.exponent == pytest.approx(1 - math.log(4) / math.log(100), abs=1e-6)
    epochs = [w * found.budget_tokens / t for w, t in zip(weights(tokens, found.exponent), tokens)]
    assert max(epochs) == pytest.approx(4, abs=1e-4) and min(epochs) == pytest.approx(1, abs=1e-4)


def test_target_entropy_is_met(spark):
    tokens = [90_000, 9_000, 1_000]
    found = find_temperature(sources(spark, tokens), target_entropy=0.9)
    assert -sum(w * math.log(w) for w in weights(tokens, found.exponent)) == pytest.approx(0.9, abs=1e-6)
    # Even equal weights have an entropy of log(3) only, and the natural shares 0.36.
    assert find_temperature(sources(spark, tokens), target_entropy=2.0).exponent == 0
    assert find_temperature(sources(spark, tokens), target_entropy=0.1).exponent == 1
    with pytest.raises(ValueError):
        find_temperature(sources(spark, tokens))


def test_mixture_holds_sources_at_their_weights(spark):
    texts = [f"made up words number {i}" for i in range(4000)]
    docs = make_docs(spark, texts, source=lambda k: "big" if k % 10 else ("small" if k % 20 else None))
    rows = mix_sources(docs, max_epochs=3).selectExpr(
        "doc.doc_id", "doc.source", "doc.text", "n_tokens", "epoch", "weight", "position").collect()
    assert {r["doc_id"] for r in rows} == set(range(4000))
    assert all(r["n_tokens"] == len(space_words(r["text"])) + 1 for r in rows)
    assert max(Counter((r["doc_id"], r["epoch"]) for r in rows).values()) == 1
    assert max(Counter(r["doc_id"] for r in rows).values()) == 3
    assert all(0 <= r["position"] < 1 for r in rows)
    # Each quarter of the mixture has the weights that the whole has.
    for quarter in range(4):
        held = defaultdict(int)
        for r in rows:
            if int(r["position"] * 4) == quarter:
                held[r["source"], r["weight"]] += r["n_tokens"]
        for (_, weight), tokens in held.items():
            assert tokens / sum(held.values()) == pytest.approx(weight, rel=0.15)


def test_budget_below_the_input_reads_less(spark):
    docs = make_docs(spark, ["one two three"] * 3000)
    read = sum(r["n_tokens"] for r in mix_sources(docs, max_epochs=1, budget_tokens=6000).collect())
    assert 6000 <= read <= 6000 * 1.1


def test_odd_rows(spark):
    docs = make_docs(spark, [None, "", "a b", "a b", "w " * 60_000], [1, 2, 3, 3, None]).selectExpr(
        "*", "1 as epoch", "'x' as block", "2 as tokens", "3 as weight")
    rows = mix_sources(docs, max_epochs=1).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 1, 3, 3, 60_001]
    assert rows[0]["doc"].asDict().keys() == set(docs.columns)
    assert mix_sources(make_docs(spark, [])).collect() == []
