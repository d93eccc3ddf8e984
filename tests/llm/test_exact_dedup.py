import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storeshift.llm.exact_dedup import duplicate_groups, sha256_hex

from .corpus import make_docs, real_docs


def recount(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((i, text or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        digest = hashlib.sha256(body.encode()).hexdigest()
        out += [(i, keep[0], len(members), (i, len(t)) == (keep[0], len(keep[1])), digest) for i, t in members]
    return sorted(out, key=str)


ODD = ["a b c", "abc", " a\tb\nc ", None, "", " \n", "été", "ÉTÉ", "x" * 50_000, "x" * 50_000 + " ", " ", "𝒳 y", "𝒳y"]


@pytest.mark.parametrize("digest", [sha256_hex, lambda text: F.length(text).cast("string")],
                         ids=["sha256", "digest that texts share"])
def test_groups_equal_a_recount(spark, digest):
    rows = list(enumerate(ODD + ["hot text"] * 300)) + [(None, "abc"), (-5, "abc"), (2**63 - 1, "only"), (-2**63, "only")]
    docs = make_docs(spark, [t for _, t in rows], [i for i, _ in rows])
    got = duplicate_groups(docs.withColumn("size", F.lit(1)).withColumn("rank", F.lit("x")), digest=digest)
    got = [tuple(r) for r in got.collect()]
    expected = recount(rows)
    assert sorted((r[:4] for r in got), key=str) == sorted((r[:4] for r in expected), key=str)
    if digest is sha256_hex:
        assert sorted(got, key=str) == expected


def test_documents_table(spark):
    docs = real_docs(spark)
    got = sorted((tuple(r) for r in duplicate_groups(docs).collect()), key=str)
    assert got == recount([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_empty_table(spark):
    assert duplicate_groups(make_docs(spark, [])).collect() == []
