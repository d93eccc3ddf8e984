"""The translation glossary: one French text per English text and site."""

import re
from collections import Counter, defaultdict
from html import unescape

import pandas as pd

from storeshift.operators.translations import glossary, pair_locales
from storeshift.plans.translations import translation_glossary

SCHEMA = "blog_id long, id long, sku string, name string, description string"


def test_most_used_text_wins_and_ties_go_to_the_smallest(spark):
    lines = [(1, 1, "A", "Mug &amp; lid", None), (1, 2, "B", "Mug & lid", None), (1, 3, "C", "Mug & lid", "x"),
             (1, 4, "A_fr", "Tasse", None), (1, 5, "B_fr", "Tasse", None), (1, 6, "C_fr", "Bol", "y"),
             (2, 7, "D", "Mug & lid", None), (2, 8, "D_fr", "b", None), (2, 9, "_frD", "a", None),
             (2, 10, "E", None, None), (2, 11, "E_fr", "c", None), (2, 12, None, "Mug & lid", None)]
    found = glossary(pair_locales(spark.createDataFrame(lines, SCHEMA), within=["blog_id"]))
    assert {tuple(r) for r in found.collect()} == {
        (1, "Mug & lid", "Tasse", 3, 2), (1, "<p>x</p>", "<p>y</p>", 1, 1), (2, "Mug & lid", "a", 2, 2)}


def decoded(reference):
    text = unescape(reference[0])
    # A number that is no character stays as written.
    return reference[0] if text == "\ufffd" else text


def clean(text):
    return re.sub(r"&#?\w+;", decoded, text).replace("  ", " ")


def test_glossary_of_the_catalog_equals_a_recount(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/catalog_rows.parquet", columns=["id", "blog_id", "sku", "name", "description"])
    rows = rows.drop_duplicates("id").dropna(subset=["sku"]).itertuples()
    english, french = defaultdict(list), []
    for r in rows:
        if "_fr" in r.sku:
            french.append(r)
        else:
            english[r.blog_id, r.sku].append(r)
    targets = defaultdict(Counter)
    for fr in french:
        for en in english[fr.blog_id, fr.sku.replace("_fr", "")]:
            if isinstance(en.name, str) and isinstance(fr.name, str):
                targets[fr.blog_id, clean(en.name)][clean(fr.name)] += 1
            if isinstance(en.description, str) and isinstance(fr.description, str):
                targets[fr.blog_id, clean(f"<p>{en.description}</p>")][clean(f"<p>{fr.description}</p>")] += 1
    want = {(*key, min(held, key=lambda t: (-held[t], t)), held.total(), len(held)) for key, held in targets.items()}
    assert want and {tuple(r) for r in translation_glossary(spark, sf001).collect()} == want
