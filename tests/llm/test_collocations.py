import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storeshift.llm.collocations import collocations, score
from storeshift.llm.queries import phrase_collocations

from .corpus import lower_ascii, make_docs, real_docs


def recount(rows, top, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        held = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in held.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= held[p[i:j]]}
        ranked = []
        for p, a in held.items():
            if p not in inside:
                s, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def mixed_texts(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Été", "é", "of", "the"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["New York City", "new  york\tcity hall", "a b c d e f", "x x x x x x x", "on the, one hand"]
    return ["".join(x + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for x in
                    rng.choices(words, weights, k=rng.randrange(60)) + rng.choices(fixed, k=2)) for _ in range(n)]


@pytest.mark.parametrize("top, min_count", [(5, 3), (40, 4), (2000, 5)])
def test_best_phrases_equal_a_full_count(spark, top, min_count):
    rng = random.Random(top)
    langs = ["en", "en", "en", "de", None]
    rows = [(rng.choice(langs), t) for t in [None, "", " \t ", "...", "ÿ\x00 \x1f a", *mixed_texts(rng, 300)]] + [("fr", "one text")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({c: F.lit(1) for c in ("phrase", "f", "n", "rank")})
    got = sorted(map(tuple, collocations(docs, top=top, min_count=min_count).collect()))
    assert got == recount(rows, top, min_count)
    assert len(got) > top / 10


def test_documents_table(spark, sf001):
    rows = [(r["lang"], r["text"]) for r in real_docs(spark).collect()]
    assert sorted(map(tuple, phrase_collocations(spark, sf001).collect())) == recount(rows, 2000, 100)


def test_scores_beyond_64_bits(spark):
    a, n, l, r = 123_456_789_012, 9_876_543_210_987, 223_456_789_012, 987_654_321_098
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").select(score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (l * r)


def test_tables_without_phrases(spark):
    assert collocations(make_docs(spark, [])).collect() == []
    assert collocations(make_docs(spark, [None, "", "a b"])).collect() == []
