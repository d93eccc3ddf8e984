"""Near-duplicate pairs checked against a brute-force Jaccard over all pairs of a site."""

import itertools
import re

import pandas as pd

from storeshift.plans.reports import near_duplicate_products, near_duplicates

SCHEMA = "id long, blog_id long, type string, sku string, name string, description string"


def word_set(name, description):
    text = ((name or "") + " " + (description or "")).lower()
    text = re.sub(r"<[^>]*>", "", text)
    words = [w for w in re.split(r"[\W_]+", text) if w]
    if len(words) < 3:
        return set(words)
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def brute_force(pdf: pd.DataFrame) -> dict:
    pdf = pdf.drop_duplicates("id")
    keep = pdf[(pdf["type"].fillna("") != "variation") & ~pdf["sku"].fillna("").str.contains("_fr")]
    out = {}
    for _blog, g in keep.groupby("blog_id"):
        docs = [(r.id, word_set(r.name, r.description)) for r in g.itertuples()]
        docs = [(i, s) for i, s in docs if s]
        for (i, a), (j, b) in itertools.combinations(docs, 2):
            out[(min(i, j), max(i, j))] = len(a & b) / len(a | b)
    return out


def check(result_rows, truth):
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in result_rows}
    for pair, sim in truth.items():
        if sim >= 0.9:
            assert pair in got, (pair, sim)
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert truth[pair] >= 0.7, (pair, truth[pair])
        assert abs(sim - truth[pair]) <= 0.05 * truth[pair]


BODY = "<p>A sturdy oak table with four legs and a <b>natural</b> oil finish for the kitchen</p>"
ROWS = [
    (1, 1, "simple", "S1", "Oak table", BODY),
    (1, 1, "simple", "S1", "Oak table", BODY),                      # exact repeat of a line
    (2, 1, "simple", "S2", "Oak table", BODY),                      # identical text
    (3, 1, "simple", "S3", "Oak Table", BODY + " extra"),           # one word more
    (4, 1, "variable", "S4", "Oak table", BODY.replace("kitchen", "garden")),
    (5, 1, "variation", "S5", "Oak table", BODY),                   # variations are left out
    (6, 1, "simple", "S1_fr", "Oak table", BODY),                   # French copies are left out
    (7, 1, "simple", None, None, None),                             # no text at all
    (8, 1, None, None, "Stool", None),                              # one word, null type and SKU
    (9, 1, "simple", "S9", "stool", ""),                            # same single word
    (10, 2, "simple", "S10", "Oak table", BODY),                    # same text on another site
    (11, 1, "simple", "S11", "Pine shelf", "Wall shelf in white pine, 80 cm"),
    (12, 1, "simple", "S12", "Pine shelf", "Wall shelf in white pine, 90 cm"),
]


def test_small_rows_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = near_duplicates(df.dropDuplicates(["id"])).collect()
    truth = brute_force(pd.DataFrame(ROWS, columns=["id", "blog_id", "type", "sku", "name", "description"]))
    check(got, truth)
    pairs = {(r["id_a"], r["id_b"]) for r in got}
    assert (1, 2) in pairs and (8, 9) in pairs
    assert not any(5 in p or 6 in p or 10 in p for p in pairs)


def test_sf001_matches_brute_force(spark, sf001):
    got = near_duplicate_products(spark, sf001).collect()
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet",
                          columns=["id", "blog_id", "type", "sku", "name", "description"])
    check(got, brute_force(pdf))
