"""Iterative handle renumbering checked against a plain Python loop over the same start handles."""

from collections import defaultdict

from storeshift.plans.catalog_views import product_slugs, unique_handles_iterative
from storeshift.sources import tables


def sort_key(row):
    return (row["type"] is None, row["type"] or "", row["sku"] is None, row["sku"] or "", row["id"])


def brute_force(rows):
    rows = [dict(r, rounds=0) for r in rows]
    while True:
        groups = defaultdict(list)
        for r in rows:
            groups[r["handle"]].append(r)
        changed = False
        for held in groups.values():
            if len(held) > 1:
                for k, r in enumerate(sorted(held, key=sort_key), start=1):
                    if k > 1:
                        r["handle"] = f"{r['handle']}-{k}"
                        r["rounds"] += 1
                        changed = True
        if not changed:
            return {r["id"]: (r["handle"], r["rounds"]) for r in rows}


def test_matches_python_loop(spark, sf001):
    handles = {r["id"]: r["handle"] for r in product_slugs(spark, sf001).collect()}
    lines = tables.catalog_lines(spark, sf001, ["id", "type", "sku"], blog_id=1).collect()
    start = [{"id": r["id"], "type": r["type"], "sku": r["sku"], "handle": handles[r["id"]]}
             for r in lines if r["id"] in handles and r["type"] != "variation"]
    got = {r["id"]: (r["handle"], r["rounds"]) for r in unique_handles_iterative(spark, sf001).collect()}
    assert got == brute_force(start)
