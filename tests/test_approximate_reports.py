"""Approximate per-site reports stay within their stated error of exact pandas values."""

import html
import re

import numpy as np
import pandas as pd

from storeshift.plans.reports import approx_distinct_tags_by_site, description_size_quantiles


def test_description_quantiles_within_rank_error(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "blog_id", "description"])
    pdf = pdf.drop_duplicates("id").dropna(subset=["description"])
    got = {r["blog_id"]: r for r in description_size_quantiles(spark, sf001).collect()}
    assert set(got) == set(pdf.blog_id)
    for blog, g in pdf.groupby("blog_id"):
        lengths = np.sort(g.description.map(len).to_numpy())
        n = len(lengths)
        r = got[blog]
        assert r["lines"] == n and r["max_length"] == lengths[-1]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = q * n
            lo = np.searchsorted(lengths, r[col], side="left")
            hi = np.searchsorted(lengths, r[col], side="right")
            # some rank the value can take lies within 1% of the line count of the exact rank
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (blog, col, r[col])


def tokens(categories, tags):
    text = (categories or "") + (tags or "")
    out = set()
    for t in re.split(r"[>,]", text):
        t = html.unescape(t.strip())
        if t:
            out.add(t)
    return out


def test_distinct_tags_within_five_percent(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet",
                          columns=["id", "blog_id", "type", "sku", "categories", "tags"]).drop_duplicates("id")
    pdf = pdf[(pdf.type.fillna("") != "variation") & ~pdf.sku.fillna("").str.contains("_fr", regex=False)]
    got = {r["blog_id"]: r["tags"] for r in approx_distinct_tags_by_site(spark, sf001).collect()}
    for blog, g in pdf.groupby("blog_id"):
        exact = set().union(*[tokens(c, t) for c, t in zip(g.categories, g.tags)])
        assert abs(got[blog] - len(exact)) <= 0.05 * len(exact) + 1, (blog, got[blog], len(exact))
