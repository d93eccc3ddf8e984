"""Collections and image galleries of imported products, recounted from the catalog lines in plain Python."""

import html

import pytest

from storeshift.plans.catalog_views import parent_handles
from storeshift.plans.products import collection_import, product_gallery_import
from storeshift.sources.tables import catalog_lines


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """Lines with a parent product, each with its handle and parent key."""
    columns = ["id", "type", "sku", "categories", "images"]
    handles = parent_handles(spark, sf0001).where("parent_handle is not null")
    return handles.join(catalog_lines(spark, sf0001, columns, blog_id=1), "id").collect()


def test_products_are_in_all_collections_above_their_categories(spark, sf0001, lines):
    expected = set()
    for r in lines:
        if r["type"] == "variation" or r["categories"] is None:
            continue
        for path in r["categories"].split(","):
            names = [html.unescape(n.strip()) for n in path.split(">")]
            names = names[:names.index("")] if "" in names else names
            expected |= {(r["id"], r["parent_handle"], " > ".join(names[:k + 1])) for k in range(len(names))}
    got = [tuple(r) for r in collection_import(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and expected and set(got) == expected


def test_galleries_list_each_image_once_in_order(spark, sf0001, lines):
    parents = {r["sku"]: r["id"] for r in lines if r["type"] != "variation" and r["sku"] is not None}
    galleries = {}
    for r in sorted(lines, key=lambda r: (r["type"] == "variation", r["sku"] is None, r["sku"] or "", r["id"])):
        images = galleries.setdefault((parents[r["parent_key"]], r["parent_handle"]), {})
        images.update(dict.fromkeys(x.strip() for x in (r["images"] or "").split(",") if x.strip()))
    expected = {(*product, src, n) for product, images in galleries.items() for n, src in enumerate(images, 1)}
    got = [tuple(r) for r in product_gallery_import(spark, sf0001).collect()]
    assert len(got) == len(expected) and expected and set(got) == expected
