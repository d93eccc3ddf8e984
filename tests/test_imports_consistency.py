"""Product import consistency and translation pairs recounted in Python."""

import html.entities
import re
from collections import Counter

import pandas as pd

from storeshift.plans.exports import product_import_all_sites
from storeshift.plans.products import product_import, read_template, variant_collapse
from storeshift.plans.translations import translation_pairs

from tests.helpers import normalize


def test_all_sites_run_equals_single_site_import(spark, sf001):
    single = product_import(spark, sf001, 1)
    assert single.columns == read_template(spark, sf001)
    every = product_import_all_sites(spark, sf001).where("blog_id = 1").drop("blog_id")
    assert normalize(every.collect()) == normalize(single.collect())
    assert single.count() == variant_collapse(spark, sf001, 1).count()


def decode(text):
    def one(m):
        ent = m.group(0)
        if ent.startswith("&#"):
            num = ent[3:-1] if ent[2] in "xX" else ent[2:-1]
            try:
                return chr(int(num, 16 if ent[2] in "xX" else 10))
            except (ValueError, OverflowError):
                return ent
        return html.entities.html5.get(ent[1:], ent)
    return re.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);", one, text)


def clean(text):
    return decode(text).replace("  ", " ")


def test_translation_pairs_recount(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "blog_id", "sku", "name", "description"])
    pdf = pdf[(pdf.blog_id == 1) & pdf.sku.notna()].drop_duplicates("id")
    fr = pdf[pdf.sku.str.contains("_fr", regex=False)].assign(base=lambda d: d.sku.str.replace("_fr", ""))
    en = pdf[~pdf.sku.str.contains("_fr", regex=False)]
    pairs = en.merge(fr, left_on="sku", right_on="base", suffixes=("_en", "_fr"))
    assert pairs.name_en.notna().all() and pairs.name_fr.notna().all()
    rows = set(zip(pairs.name_en, pairs.name_fr))
    both = pairs[pairs.description_en.notna() & pairs.description_fr.notna()]
    rows |= {(f"<p>{a}</p>", f"<p>{b}</p>") for a, b in zip(both.description_en, both.description_fr)}
    want = Counter((clean(a), clean(b)) for a, b in rows)
    got = Counter((r["source"], r["target"]) for r in translation_pairs(spark, sf001).collect())
    assert got == want


def test_all_sites_translation_pairs_equal_per_site_runs(spark, sf001):
    from storeshift.plans.translations import translation_pairs_all_sites
    every = translation_pairs_all_sites(spark, sf001)
    assert "blog_id" in every.columns
    for blog in (1, 2):
        per_site = every.where(f"blog_id = {blog}").select("source", "target")
        assert normalize(per_site.collect()) == normalize(translation_pairs(spark, sf001, blog).collect())
