"""Category suggestions: held-out accuracy on built rows and an exact naive Bayes recount."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd

from storeshift.operators import classify
from storeshift.plans.reports import category_suggestion, suggest_categories

from tests.helpers import most_rows

SCHEMA = "id long, blog_id long, type string, sku string, name string, description string, categories string"

ROWS = [
    (1, 1, "simple", "T1", "Green tea leaves", "loose leaf tea", "Pantry > Tea"),
    (2, 1, "simple", "T2", "Black tea bags", "strong tea", "Pantry > Tea"),
    (3, 1, "simple", "T3", "Oolong tea tin", None, "Pantry > Tea"),
    (4, 1, "simple", "B1", "Cotton bath towel", "soft towel", "Bath"),
    (5, 1, "simple", "B2", "Bath mat", "cotton mat for the bath", "Bath"),
    (6, 1, "simple", "B3", "Bath robe", "soft cotton robe", "Bath"),
    (7, 1, "simple", "C1", "Coffee grinder", "burr grinder for coffee", "Kitchen > Coffee, Sale"),
    (8, 1, "simple", "C2", "Coffee press", "glass coffee press", "Kitchen > Coffee"),
    (9, 2, "simple", "X1", "Jasmine tea", "tea", "Garden"),          # another site's labels
    # held out: no categories
    (20, 1, "simple", "T9", "Jasmine tea", "fragrant tea", None),
    (21, 1, "variable", "B9", "Bath sheet", "large cotton towel", None),
    (22, 1, None, None, "Coffee mug", "for coffee", None),
    (23, 1, "variation", "B9-1", "Bath sheet blue", None, None),   # variations are not products
    (24, 1, "simple", "T9_fr", "The au jasmin", None, None),          # French copies are skipped
    (25, 1, "simple", "Z1", None, None, None),                        # no text
    (26, 1, "simple", "Z2", "Zzz", "qqq", None),                      # no known word
]


def test_held_out_rows_get_their_category(spark):
    got = {r["id"]: r for r in suggest_categories(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert set(got) == {20, 21, 22, 25, 26}
    assert got[20]["suggested_category"] == "Pantry > Tea"
    assert got[21]["suggested_category"] == "Bath"
    assert got[22]["suggested_category"] == "Kitchen > Coffee"
    assert got[25]["suggested_category"] == got[26]["suggested_category"] == "Bath"     # as frequent as tea, first by name


def test_blocks_dont_change_suggestions(spark, monkeypatch):
    lines = spark.createDataFrame(ROWS, SCHEMA)
    whole = sorted(suggest_categories(lines).collect())
    monkeypatch.setattr(classify, "WORDS_PER_BLOCK", 5)
    monkeypatch.setattr(classify, "LABELS_PER_BLOCK", 1)
    assert sorted(suggest_categories(lines).collect()) == whole


def test_common_words_make_no_row_per_product_and_category(spark):
    rows = [(i, 1, "simple", f"S{i}", "soft cotton towel", None, f"Shelf {i}" if i < 300 else None) for i in range(600)]
    found = suggest_categories(spark.createDataFrame(rows, SCHEMA))
    assert most_rows(found) <= 3 * len(rows)
    assert {(r["suggested_category"], r["shared_words"]) for r in found.collect()} == {("Shelf 0", 3)}


def words(text):
    return set(w for w in re.split(r"[\W_]+", re.sub(r"<[^>]*>", "", text.lower())) if w)


def test_scores_match_exact_naive_bayes(spark, sf001):
    got = category_suggestion(spark, sf001).collect()
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet").drop_duplicates("id")
    pdf = pdf[(pdf.type.fillna("") != "variation") & ~pdf.sku.fillna("").str.contains("_fr", regex=False)]
    labels = {r.blog_id: defaultdict(set) for r in pdf.itertuples()}
    doc_words = {}
    for r in pdf.itertuples():
        doc_words[r.id] = words(f"{r.name or ''} {r.description or ''}")
    for r in got:
        assert pdf.loc[pdf.id == r["id"], "categories"].isna().all()
    by_site = {r["blog_id"]: [] for r in got}
    for r in got:
        by_site[r["blog_id"]].append(r)
    for blog, rows in list(by_site.items())[:3]:
        site = pdf[(pdf.blog_id == blog) & pdf.categories.notna()]
        model = spark_free_model(site, doc_words)
        for r in rows:
            best = max(model(doc_words[r["id"]]).values())
            assert abs(r["score"] - best) < 1e-4


def spark_free_model(site, doc_words):
    n_c, n_wc, docs = Counter(), defaultdict(Counter), set()
    for r in site.itertuples():
        paths = set()
        for path in r.categories.split(","):
            names = [n.strip(" \t\n\r").replace("&amp;", "&") for n in path.split(">")]
            if "" in names:
                names = names[:names.index("")]
            if names:
                paths.add(" > ".join(names))
        full = {p for p in paths if not any(q != p and q.startswith(p + " > ") for q in paths)}
        for label in full:
            docs.add(r.id)
            n_c[label] += 1
            for w in doc_words[r.id]:
                n_wc[label][w] += 1
    vocab = set().union(*[set(c) for c in n_wc.values()])
    total = {c: sum(n_wc[c].values()) for c in n_c}

    def score(ws):
        known = ws & vocab
        return {c: math.log(n_c[c] / len(docs)) + sum(math.log((n_wc[c][w] + 1) / (total[c] + len(vocab)))
                                                       for w in known)
                for c in n_c}
    return score
