"""Files written after a sync: the catalog table and the translation import."""

import csv
import os

from pyspark.sql import functions as F

from storeshift.plans.changes import catalog_current_state
from storeshift.plans.exports import read_catalog_table, upsert_catalog_table, write_translation_pairs_after_sync
from storeshift.plans.translations import translation_pairs_after_sync


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_table_keeps_the_newest_line_per_id(spark, sf0001, tmp_path):
    folder, export = str(tmp_path / "catalog"), str(tmp_path / "export")
    assert read_catalog_table(spark, folder) is None
    upsert_catalog_table(spark, sf0001, folder)
    current = catalog_current_state(spark, sf0001)
    expected = rows(current)
    assert rows(read_catalog_table(spark, folder)) == expected

    # A stopped run leaves a version without its end mark; a rerun gives the same table.
    os.makedirs(f"{folder}/99999999999999999999")
    upsert_catalog_table(spark, sf0001, folder)
    assert rows(read_catalog_table(spark, folder)) == expected

    # A later export with one newer line, one older line and one new product.
    first, second = (r["id"] for r in current.orderBy("id").limit(2).collect())
    one, two = current.where(F.col("id") == first), current.where(F.col("id") == second)
    day = F.expr("interval 1 day")
    later = one.withColumn("name", F.lit("newer")).withColumn("exported_at", F.col("exported_at") + day).unionByName(
        two.withColumn("name", F.lit("older")).withColumn("exported_at", F.col("exported_at") - day)).unionByName(
        one.withColumn("id", F.lit(-1).cast("long")).withColumn("name", F.lit("added")))
    later.write.parquet(f"{export}/catalog_changes.parquet")
    later.limit(0).write.parquet(f"{export}/catalog_rows.parquet")
    upsert_catalog_table(spark, export, folder)
    names = {r["id"]: r["name"] for r in read_catalog_table(spark, folder).collect()}
    assert len(names) == len(expected) + 1
    assert (names[first], names[-1]) == ("newer", "added")
    assert names[second] == two.first()["name"]


def test_translation_file_after_sync_is_overwritten(spark, sf0001, tmp_path):
    path = tmp_path / "translations.csv"
    path.write_text("an earlier file")
    write_translation_pairs_after_sync(spark, sf0001, str(path))
    with open(path, newline="", encoding="utf-8") as file:
        header, *lines = csv.reader(file)
    assert header == ["source", "target"]
    assert sorted(map(tuple, lines)) == sorted(map(tuple, translation_pairs_after_sync(spark, sf0001).collect()))
