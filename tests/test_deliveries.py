"""Imports of delivered catalog files. All products are made up for the test."""

import csv
import datetime as dt
import glob
import io
from collections import Counter, defaultdict

import pytest

from storeshift.plans.changes import catalog_delivery_merge
from storeshift.plans.deliveries import attribute_sheet, delivered_catalog_import, write_delivered_import

HEADER = ["ID", "Type", "SKU", "Name", "Regular price", *[h for n in range(1, 6) for h in (f"Attribute {n} name", f"Attribute {n} value(s)")]]


def deliver(spark, folder, files):
    def text(lines):
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows([HEADER, *[line + [""] * (len(HEADER) - len(line)) for line in lines]])
        return out.getvalue()

    rows = [(f"f{i}.csv", blog, dt.datetime(2026, 1, i + 1), text(lines)) for i, (blog, lines) in enumerate(files)]
    spark.createDataFrame(rows, "file_name string, blog_id long, delivered_at timestamp, content string").write.parquet(
        f"{folder}/catalog_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    late = [""] * 8 + ["packaging"]
    return deliver(spark, tmp_path_factory.mktemp("deliveries"), [
        (1, [["1", "variable", "T:1", "Tea", "5", *late, "tin"], ["2", "variation", "T:1-b", "Tea bag", "3", *late, "bag"],
             ["3", "simple", "T:3", "Cup", "4,50", "size", "L"], ["4", "simple", "bare", "Bowl", "2", "size", "L"],
             ["5", "simple", "T:5", "Pot", "2", "size", "L"], ["6", "simple", "T:5", "Pan", "2", "size", "L"],
             ["7", "simple", "T:7", "Jar", "2", "size", "L", "size", "M"], ["", "simple", "T:8", "Lid", "2", "size", "S"]]),
        (2, [["9", "simple", "T:5", "Pot", "2", "Size", "L"]]),
        (1, [["5", "simple", "T:5x", "Pot", "3", "size", "XL"]])])


def test_lines_that_would_stop_the_import_are_set_aside(spark, deliveries, tmp_path):
    rows = write_delivered_import(spark, deliveries, str(tmp_path / "out")).collect()
    got = sorted((r["blog_id"], r["handle"], r["option_value"], r["variant_sku"], r["variant_price"]) for r in rows)
    assert got == [(1, "pan", "Default Title", "5", 2.0), (1, "pot", "Default Title", "5x", 3.0), (1, "tea", "bag", "1-b", 3.0),
                   (1, "tea", "tin", "1", 5.0), (2, "pot", "Default Title", "5", 2.0)]
    aside = spark.read.parquet(str(tmp_path / "out" / "set-aside")).collect()
    assert {(r["id"], r["reason"]) for r in aside} == {
        ("3", "unreadable number: regular_price"), ("4", "SKU without namespace"), ("7", "attribute held twice: size"), (None, "no ID")}
    files = {f[-5]: list(csv.DictReader(open(f, encoding="utf-8"))) for f in glob.glob(str(tmp_path / "out" / "*.csv"))}
    assert {k: [r["Handle"] for r in v] for k, v in files.items()} == {"1": ["pan", "pot", "tea", "tea"], "2": ["pot"]}


def test_products_that_share_a_sku_are_all_set_aside(spark, tmp_path):
    folder = deliver(spark, tmp_path, [(1, [[str(i), "simple", "T:5", "Pot", "2", "size", "L"] for i in (1, 2)]
                                           + [["3", "simple", "T:6", "Pot", "2", "size", "L"]])])
    assert [(r["handle"], r["variant_sku"]) for r in delivered_catalog_import(spark, folder).collect()] == [("pot", "6")]


def test_attribute_sheet_equals_a_recount(spark, sf001):
    cells = defaultdict(list)
    for r in catalog_delivery_merge(spark, sf001).select("attributes").collect():
        for a in r["attributes"]:
            cells[a["name"]].append(a["value"])
    got = {r["attribute"]: (r["products"], r["distinct_values"]) for r in attribute_sheet(spark, sf001).collect()}
    assert got == {name: (len(v), len(Counter(v))) for name, v in cells.items()}


def test_attributes_that_differ_in_case_get_their_own_column(spark, tmp_path):
    folder = deliver(spark, tmp_path, [(1, [["1", "simple", "T:1", "Pot", "2", "Size", "L", "size", "M", "a b, `c`", "x"],
                                            ["2", "simple", "T:2", "Pot", "2", "id", "7"]])])
    assert sorted(map(tuple, attribute_sheet(spark, folder).collect())) == [
        ("Size", 1, 1), ("a b, `c`", 1, 1), ("id", 1, 1), ("size", 1, 1)]
