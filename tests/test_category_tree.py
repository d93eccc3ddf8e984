"""Category hierarchy recounted in Python from the catalog lines."""

from collections import defaultdict

import pandas as pd

from storeshift.plans.reports import category_tree

from tests.test_imports_consistency import decode


def nodes_of(categories):
    out = set()
    for path in categories.split(","):
        names = []
        for name in path.split(">"):
            name = decode(name.strip())
            if name == "":
                break
            names.append(name)
            out.add(tuple(names))
    return out


def test_tree_recount(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet",
                          columns=["id", "blog_id", "type", "sku", "categories"]).drop_duplicates("id")
    pdf = pdf[(pdf.type.fillna("") != "variation") & ~pdf.sku.fillna("").str.contains("_fr", regex=False)
              & pdf.categories.notna()]
    products = defaultdict(set)
    for r in pdf.itertuples():
        for node in nodes_of(r.categories):
            products[(r.blog_id, node)].add(r.id)
    want = {(b, " > ".join(n), n[-1], len(n), " > ".join(n[:-1]) if len(n) > 1 else None, len(ids))
            for (b, n), ids in products.items()}
    got = {tuple(r) for r in category_tree(spark, sf001).collect()}
    assert got == want
