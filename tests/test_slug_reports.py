"""Handle collisions and the duplicate slug report recounted from the job's slugs."""

from collections import Counter, defaultdict

from storeshift.plans.catalog_views import duplicate_slug_report, handle_collisions, product_slugs
from storeshift.sources import tables


def test_handle_collisions_recount(spark, sf001):
    slugs = {r["id"]: r["handle"] for r in product_slugs(spark, sf001).collect()}
    types = {r["id"]: r["type"] for r in tables.catalog_lines(spark, sf001, ["id", "type"], blog_id=1).collect()}
    held = defaultdict(list)
    for i, h in slugs.items():
        if types[i] != "variation":
            held[h].append(i)
    want = {(h, len(ids), tuple(sorted(ids))) for h, ids in held.items() if len(ids) > 1}
    got = {(r["handle"], r["rows"], tuple(r["ids"])) for r in handle_collisions(spark, sf001).collect()}
    assert got == want


def test_duplicate_slug_report_recount(spark, sf001):
    slugs = {r["id"]: r["slug"] for r in product_slugs(spark, sf001).collect()}
    shared = Counter(slugs.values())
    got = duplicate_slug_report(spark, sf001).collect()
    assert {r["id"] for r in got} == {i for i, s in slugs.items() if shared[s] > 1}
    assert all(slugs[r["id"]] == r["slug"] for r in got)
    keys = [(r["name"], r["id"]) for r in got]
    assert keys == sorted(keys)
