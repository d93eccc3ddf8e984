"""Numbering inside groups equals one window per group, also for a very large group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from storeshift.operators.ranking import catalog_order, number_within, order_buckets


def differences(df):
    """Rows whose rank or group size differs from a plain window's."""
    w = Window.partitionBy("slug")
    plain = df.select("id", F.row_number().over(w.orderBy(*catalog_order())).alias("want"),
                      F.count(F.lit(1)).over(w).alias("size"))
    got = number_within(df, ["slug"], catalog_order(), "r", "n")
    return got.join(plain, "id").where("r <> want or n <> size or length(description) <> 200").count(), got.count()


def test_slug_with_300_000_lines(spark):
    df = spark.range(300_000).select(
        "id", F.lit("mug").alias("slug"), F.repeat(F.lit("text "), 40).alias("description"),
        F.expr("element_at(array('simple', 'variable', null), cast(hash(id) % 3 + 3 as int) % 3 + 1)").alias("type"),
        F.expr("if(id % 7 = 0, null, concat('KT:', hash(id, 1) % 50000, '-', id % 90))").alias("sku"))
    assert differences(df) == (0, 300_000)


def test_small_groups_and_nulls(spark):
    rows = [(i, f"cup{i % 4}", "simple", f"C{i}") for i in range(20)]
    rows += [(2000, None, "simple", "N1"), (2001, None, None, None), (2002, None, None, "")]
    df = spark.createDataFrame(rows, "id long, slug string, type string, sku string")
    assert differences(df.withColumn("description", F.repeat(F.lit("x"), 200))) == (0, 23)


def test_slug_with_one_sku_prefix_is_cut_into_many_buckets(spark):
    df = spark.range(300_000).select("id", F.lit("mug").alias("slug"), F.lit("variation").alias("type"),
                                     F.format_string("KT:500000-%06d", "id").alias("sku"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        sizes = [r["count"] for r in order_buckets(df, ["slug"], catalog_order()).groupBy("_bucket").count().collect()]
    finally:
        spark.conf.set(name, before)
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
