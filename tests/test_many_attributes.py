"""Products keep every attribute of an export, however many slots it has."""

import pytest

from storeshift.operators.catalog import attribute_keys, attribute_wide
from storeshift.plans.products import product_import
from storeshift.sources import tables
from storeshift.sources.csv_files import read_catalog_csv


@pytest.fixture(scope="module")
def six_slots(spark, sf0001, tmp_path_factory):
    """A data folder whose catalog has six attribute slots (products made up for the test)."""
    folder = tmp_path_factory.mktemp("six-slots")
    slots = range(1, 7)
    header = ["ID", "Blog", "Type", "SKU", "Name", "Published", *[h for n in slots for h in (f"Attribute {n} name", f"Attribute {n} value(s)")]]

    def line(i, kind, sku, name, attributes):
        return ",".join([str(i), "1", kind, sku, name, "1", *[x for n in slots for x in attributes.get(n, ("", ""))]])

    lines = [line(1, "variable", "KT:9", "Green Tea", {4: ("packaging", "tin")}),
             line(2, "variation", "KT:9-1", "Green Tea - bag", {4: ("packaging", "bag"), 6: ("size", "L")}),
             line(3, "simple", "KT:8", "Cup", {6: ("Manufacturer", "Kiln & Co")}),
             line(4, "simple", "KT:7", "No attributes", {5: ("color", "")})]
    (folder / "export.csv").write_text("\n".join([",".join(header), *lines]) + "\n", encoding="utf-8")
    read_catalog_csv(spark, str(folder / "export.csv")).write.parquet(str(folder / "catalog_rows.parquet"))
    tables.template_columns(spark, sf0001).write.parquet(str(folder / "template_columns.parquet"))
    return str(folder)


def test_import_reads_every_slot(spark, six_slots):
    rows = product_import(spark, six_slots).collect()
    got = [(r["Handle"], r["Variant SKU"], r["Option1 Value"], r["Vendor"]) for r in rows]
    assert got == [("cup", "8", "Default Title", "Kiln & Co"), ("green-tea", "9", "tin", None), ("green-tea", "9-1", "bag", "")]


def test_columns_for_attributes_that_no_one_named(spark, six_slots):
    lines = tables.catalog_lines(spark, six_slots)
    keys = attribute_keys(lines)
    assert keys == ["Manufacturer", "packaging", "size"]
    got = sorted(map(tuple, attribute_wide(lines, {k: k for k in keys}).collect()))
    assert got == [(1, None, "tin", None), (2, None, "bag", "L"), (3, "Kiln & Co", None, None)]
