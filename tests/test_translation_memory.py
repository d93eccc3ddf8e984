"""Translation memory suggestions checked against an exact best match over all memory titles."""

import re

import pandas as pd

from storeshift.operators import similarity
from storeshift.operators.similarity import best_matches
from storeshift.plans.translations import translation_memory_suggest

from tests.helpers import most_rows


def title_key(s):
    s = re.sub(r"<[^>]*>", "", s.lower())
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" \t\n\x0b\f\r")


def grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)} if len(s) >= 3 else set(s)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_suggestions_match_exact_best(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "blog_id", "type", "sku", "name"])
    pdf = pdf[(pdf.blog_id == 1) & pdf.sku.notna()].drop_duplicates("id")
    fr = pdf[pdf.sku.str.contains("_fr", regex=False)].assign(base=lambda d: d.sku.str.replace("_fr", ""))
    en = pdf[~pdf.sku.str.contains("_fr", regex=False)]
    pairs = en.merge(fr, left_on="sku", right_on="base", suffixes=("_en", "_fr"))
    pairs = pairs[pairs.name_en.notna() & pairs.name_fr.notna()]
    memory = [grams(title_key(t)) for t in pairs.name_en if title_key(t)]
    todo = en[(en.type.fillna("") != "variation") & ~en.sku.isin(fr.base) & en.name.notna()]

    got = {r["id"]: r for r in translation_memory_suggest(spark, sf001).collect()}
    checked = 0
    for row in todo.itertuples():
        key = title_key(row.name)
        if not key:
            continue
        best = max((jaccard(grams(key), m) for m in memory), default=0.0)
        if best >= 0.75:
            assert row.id in got, (row.id, row.name, best)
            checked += 1
        if row.id in got:
            r = got[row.id]
            assert abs(r["similarity"] - best) < 1e-6
            assert abs(jaccard(grams(key), grams(title_key(r["source_title"]))) - best) < 1e-6
    assert set(got) <= set(todo.id)
    assert all(r["similarity"] >= 0.6 for r in got.values())
    assert checked > 0


def test_no_match_at_the_threshold_is_missed(spark):
    # Each query shares 6 of 8 tokens with one entry: a similarity of exactly 0.6.
    ids = spark.range(5000)
    memory = ids.selectExpr("1 as blog_id", "id as mkey", "transform(sequence(0, 7), i -> xxhash64(id, i)) as set")
    queries = ids.selectExpr("1 as blog_id", "id as qkey", "transform(sequence(2, 9), i -> xxhash64(id, i)) as set")
    found = best_matches(queries, memory, "blog_id", 0.6)
    assert found.where("qkey = mkey and similarity = 0.6").count() == found.count() == 5000


def test_common_tokens_make_no_row_per_query_and_entry(spark):
    # All sets share 6 tokens and have one of their own.
    ids = spark.range(300).selectExpr("1 as blog_id", "id as key", "array(1L, 2L, 3L, 4L, 5L, 6L, 100 + id) as set")
    found = best_matches(ids.withColumnRenamed("key", "qkey"), ids.withColumnRenamed("key", "mkey"), "blog_id", 0.6)
    assert most_rows(found) <= 3 * 300
    assert found.where("qkey = mkey and similarity = 1").count() == found.count() == 300


def test_blocks_dont_change_matches(spark, monkeypatch):
    # Entries 0 to 9 come twice, so the smaller key must win over all blocks.
    memory = spark.range(20).selectExpr("1 as blog_id", "id as mkey", "transform(sequence(0, 7), i -> id % 10 + i) as set")
    queries = spark.range(10).selectExpr("1 as blog_id", "id as qkey", "transform(sequence(0, 7), i -> id + i) as set")
    monkeypatch.setattr(similarity, "QUERY_TOKENS_PER_BLOCK", 30)
    monkeypatch.setattr(similarity, "MEMORY_TOKENS_PER_BLOCK", 30)
    found = best_matches(queries, memory, "blog_id", 0.6).collect()
    assert sorted((r["qkey"], r["mkey"], r["similarity"]) for r in found) == [(i, i, 1.0) for i in range(10)]
