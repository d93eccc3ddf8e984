import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from storeshift.llm.queries import word_variants
from storeshift.llm.spelling_variants import spelling_variants

from .corpus import lower_ascii, make_docs, real_docs


def recount(rows, min_count=3):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower_ascii(run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= min_count}
    # Words one edit apart are equal once a letter is cut from one of them, or from both at one place.
    near, holes = defaultdict(set), defaultdict(set)
    for w in n:
        for i in range(len(w)):
            holes[w[:i], w[i + 1:]].add(w)
            cut = w[:i] + w[i + 1:]
            if cut in n:
                near[w].add(cut)
                near[cut].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return sorted(out)


def collected(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block", [512, 3])
def test_variants_equal_a_recount(spark, block):
    rng = random.Random(5)

    def word(k):
        return "".join(rng.choices("abAé×ß", k=k))

    seeds = [word(rng.randrange(4, 9)) for _ in range(40)] + ["aaaaa", "aaaaaa", "x" * 3000, "x" * 3001, "x" * 2999 + "y"]
    close = ["b" * i + "é" + "b" * (7 - i + j) for i in range(8) for j in range(4)]
    seeds = close + seeds
    texts = [None, "", "123 日本語 naïve", "é" * 20_000] + [
        rng.choice([" ", "-", "日"]).join(rng.choices(seeds, [2.0 ** (i % 7) for i in range(len(seeds))], k=30) + [word(6)])
        for _ in range(300)]
    rows = list(enumerate(texts)) + [(None, texts[9]), (9, texts[9]), (9, texts[10])]
    docs = make_docs(spark, [t for _, t in rows], [i for i, _ in rows])
    got = collected(spelling_variants(docs.withColumns({c: F.lit("x") for c in ("word", "n", "side", "key")}), block=block))
    assert got == recount(rows)
    assert sum(r[1] is not None for r in got) > 20 and any(r[1] != r[2] for r in got if r[1])


def test_documents_table(spark, sf001):
    assert collected(word_variants(spark, sf001)) == recount([(r["doc_id"], r["text"]) for r in real_docs(spark).collect()])


def test_empty_table(spark):
    assert spelling_variants(make_docs(spark, [])).collect() == []
