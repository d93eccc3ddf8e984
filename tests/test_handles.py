"""Slug numbering and the parent lookup, recounted in Python from the catalog lines."""

import re
from collections import defaultdict

from storeshift.plans.catalog_views import parent_handles, product_slugs
from storeshift.sources import tables


def order_key(row):
    return (row["type"] is None, row["type"] or "", row["sku"] is None, row["sku"] or "", row["id"])


def test_slugs_are_url_safe_and_numbered_by_catalog_order(spark, sf001):
    slugs = {r["id"]: r for r in product_slugs(spark, sf001).collect()}
    lines = {r["id"]: r for r in tables.catalog_lines(spark, sf001, ["id", "type", "sku"], blog_id=1).collect()}
    groups = defaultdict(list)
    for i, r in slugs.items():
        assert re.fullmatch(r"[a-z0-9]+(-[a-z0-9]+)*|", r["slug"]), r["slug"]
        groups[r["slug"]].append(lines[i])
    for slug, held in groups.items():
        if len(held) == 1:
            assert slugs[held[0]["id"]]["handle"] == slug
        else:
            for k, line in enumerate(sorted(held, key=order_key), start=1):
                assert slugs[line["id"]]["handle"] == f"{slug}{k}"


def test_parent_lookup_by_sku_prefix(spark, sf001):
    slugs = {r["id"]: r["handle"] for r in product_slugs(spark, sf001).collect()}
    lines = [r for r in tables.catalog_lines(spark, sf001, ["id", "type", "sku"], blog_id=1).collect()
             if r["id"] in slugs]
    parents = {}
    for r in lines:
        if r["type"] != "variation" and r["sku"] is not None:
            assert r["sku"] not in parents
            parents[r["sku"]] = slugs[r["id"]]
    got = {r["id"]: (r["parent_key"], r["parent_handle"]) for r in parent_handles(spark, sf001).collect()}
    assert set(got) == set(slugs)
    for r in lines:
        key = (r["sku"] or "").split("-", 1)[0]
        assert got[r["id"]] == (key, parents.get(key)), r
