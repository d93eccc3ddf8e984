"""A rerun replaces import files only once the new ones are complete."""

import csv
import glob

import pytest
from pyspark.sql import functions as F

from storeshift.operators.products import PRODUCT_COLUMNS
from storeshift.plans.exports import (all_site_products, last_export_time,
                                      write_customer_import_incremental, write_products_by_handle)
from storeshift.session import stage_table
from storeshift.sources.csv_files import write_single_csv


def test_stopped_rerun_leaves_the_earlier_products(spark, sf0001, tmp_path):
    folder = str(tmp_path / "products")
    products = stage_table(all_site_products(spark, sf0001), "test-products")

    def files():
        return {f: open(f, encoding="utf-8").read() for f in glob.glob(f"{folder}/blog_id=*/part-*.csv")}

    write_products_by_handle(products, folder, PRODUCT_COLUMNS, ["blog_id"], files=3)
    before = files()
    assert before
    stopped = products.withColumn("Title", F.when(F.col("blog_id") > 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("Title")))
    with pytest.raises(Exception, match="stopped"):
        write_products_by_handle(stopped, folder, PRODUCT_COLUMNS, ["blog_id"], files=3)
    assert files() == before

    write_products_by_handle(products.where("blog_id = 1"), folder, PRODUCT_COLUMNS, ["blog_id"], files=3)
    assert {f.split("blog_id=")[1].split("/")[0] for f in files()} == {"1"}


def test_stopped_rerun_leaves_the_earlier_file(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    write_single_csv(spark.range(3), str(path))
    stopped = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_single_csv(stopped, str(path))
    assert path.read_text() == "id\n0\n1\n2\n"
    write_single_csv(spark.range(1), str(path))
    assert path.read_text() == "id\n0\n"


def read_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_later_customer_export_starts_at_the_last_one(spark, sf0001, tmp_path):
    state, far = str(tmp_path / "state"), 4_000_000_000
    first = read_rows(write_customer_import_incremental(spark, sf0001, str(tmp_path), state, epoch=far))
    assert len(first) > 1 and last_export_time(spark, state, 1).timestamp() == far
    assert len(read_rows(write_customer_import_incremental(spark, sf0001, str(tmp_path), state, epoch=far + 1))) == 1
