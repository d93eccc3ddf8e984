"""Import tag lists recounted in Python from the catalog lines."""

import re

import pandas as pd

from storeshift.plans.catalog_views import catalog_english_rows
from storeshift.plans.products import tag_normalization

from tests.test_imports_consistency import decode


def tag_list(categories, tags):
    text = ((categories or "") + (tags or "")).strip()
    tokens = sorted({t.strip() for t in re.split(r"[>,]", text)})
    return decode(",".join(tokens))


def test_tags_recount(spark, sf001):
    ids = {r["id"] for r in catalog_english_rows(spark, sf001).select("id").collect()}
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "type", "categories", "tags"])
    pdf = pdf[pdf.id.isin(ids)].drop_duplicates("id")
    want = {r.id: ("" if r.type == "variation" else tag_list(r.categories, r.tags)) for r in pdf.itertuples()}
    got = {r["id"]: r["tags"] for r in tag_normalization(spark, sf001).collect()}
    assert got == want
