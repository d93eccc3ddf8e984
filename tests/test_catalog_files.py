"""Delivered catalog files: merged records, odd fields, and files that must be refused."""

import csv
import datetime as dt
import io

import duckdb
import pytest
from pyspark.errors import PySparkException

from storeshift.plans.changes import catalog_delivery_merge
from storeshift.sources.csv_files import parse_catalog_files

SCHEMA = "file_name string, blog_id long, delivered_at timestamp, content string"
DAY = dt.datetime(2026, 1, 5)


def test_fields_are_found_by_header(spark):
    # Made up for the test: a byte order mark, a quoted line break, missing-value tokens, edge spaces, reversed slots.
    content = ('﻿SKU,ID,Name,Published,Other,Attribute 1 name,Attribute 1 value(s),Attribute 2 name,Attribute 2 value(s)\n'
               '047,1,"Mug ""L""\nblue",1,x,size,L,color,blue\n'
               ' a ,2,NA,,x,size,,None,red\n')
    rows = parse_catalog_files(spark.createDataFrame([("a.csv", 3, DAY, content), ("empty.csv", 3, DAY, "")], SCHEMA)).collect()
    first, second = sorted(rows, key=lambda r: r["id"])
    assert (first["sku"], first["name"], first["published"], first["blog_id"]) == ("047", 'Mug "L"\nblue', 1.0, 3)
    assert [tuple(a) for a in first["attributes"]] == [("color", "blue"), ("size", "L")]
    assert (second["sku"], second["name"], second["published"], second["attributes"]) == (" a ", None, None, [])


def test_unpaired_attribute_headers_name_the_file(spark):
    files = spark.createDataFrame([("broken.csv", 1, DAY, "ID,Attribute 1 name\n1,size\n")], SCHEMA)
    with pytest.raises(PySparkException, match="broken.csv"):
        parse_catalog_files(files).collect()


def test_latest_file_wins(spark, sf0001):
    files = duckdb.sql(f"select delivered_at, content from '{sf0001}/catalog_files.parquet' order by delivered_at").fetchall()
    expected = {}
    for delivered, content in files:
        for r in csv.DictReader(io.StringIO(content.removeprefix("﻿"), newline="")):
            expected[int(r["ID"])] = (r["Regular price"], delivered)
    got = {r["id"]: r for r in catalog_delivery_merge(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for key, (price, delivered) in expected.items():
        if sum(d == delivered for d, _ in files) == 1:
            assert got[key]["regular_price"] == (float(price) if price not in ("", "NA", "N/A", "NULL", "None", "nan") else None)
