"""Product name audit recounted in Python."""

import re
import unicodedata

import pandas as pd

from storeshift.plans.reports import name_text_issues


def issues(name):
    found = set()
    if name != name.strip() or (name and (name[0].isspace() or name[-1].isspace())):
        found.add("edge_space")
    if any(unicodedata.category(c) == "Cc" for c in name):
        found.add("control_char")
    if "  " in name:
        found.add("double_space")
    if re.search(r"&([A-Za-z]+|#[0-9]+|#[xX][0-9A-Fa-f]+);", name):
        found.add("entity")
    if not unicodedata.is_normalized("NFKC", name):
        found.add("not_nfkc")
    if "#REF!" in name:
        found.add("ref_error")
    if len(name) > 255:
        found.add("long")
    return found


def test_name_issues_recount(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "blog_id", "name"]).drop_duplicates("id")
    want = {(r.id, r.blog_id, issue, r.name) for r in pdf.dropna(subset=["name"]).itertuples()
            for issue in issues(r.name)}
    got = {tuple(r) for r in name_text_issues(spark, sf001).collect()}
    assert got == want
