import random
from collections import defaultdict

from pyspark.sql import functions as F

from storeshift.llm.line_dedup import drop_repeated_lines
from storeshift.llm.queries import shared_lines

from .corpus import lower_ascii, make_docs, real_docs

SPACE = " \t\n\x0b\f\r"


def recount(rows, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[lower_ascii(line.strip(SPACE))].add(i)
    keep = {key: max(x for x in ids if x is not None) for key, ids in holders.items()
            if len(key) >= min_chars and len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keep.get(lower_ascii(x.strip(SPACE)), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_shared_lines_equal_a_recount(spark):
    rng = random.Random(3)
    shared = ["Subscribe to our newsletter for more stories", "É" * 39 + "x", "É" * 39, "z" * 40, "short"]
    odd = [None, "", "\n", "\n\n" + shared[0], shared[0], f"\t{shared[0].upper()} \r\n end", f"{shared[0]}\n{shared[0]}\n",
           "x" * 30_000 + "\n" + shared[1], shared[1].lower(), "\xa0" + shared[0]]
    texts = odd + ["\n".join(rng.choices([*shared, "own line", ""], k=rng.randrange(12))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(7, odd[7]), (7, "other text of one id\n" + shared[0]), (None, shared[0]), (None, shared[3])]
    docs = make_docs(spark, [t for _, t in rows], [i for i, _ in rows])
    docs = docs.withColumns({c: F.lit("x") for c in ("h1", "at", "hash", "id", "dropped", "line")})
    got = collected(drop_repeated_lines(docs))
    assert got == recount(rows)
    assert sum(r[3] for r in got) > 300


def test_documents_table_keeps_all_other_lines(spark):
    docs = real_docs(spark)
    got = collected(drop_repeated_lines(docs, min_docs=3))
    assert got == recount([(r["doc_id"], r["text"]) for r in docs.collect()], min_docs=3)


def test_digest_of_kept_lines(spark, sf001):
    import hashlib
    rows = [(r["doc_id"], r["text"]) for r in real_docs(spark).collect()]
    expected = sorted(((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in recount(rows)), key=str)
    assert collected(shared_lines(spark, sf001)) == expected


def test_empty_table(spark):
    assert drop_repeated_lines(make_docs(spark, [])).collect() == []
