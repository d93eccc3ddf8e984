import datetime as dt
from html import unescape
from html.entities import html5

import pytest

from storeshift.functions.text import decode_entities, slugify
from storeshift.functions.time import utc_date, utc_week


def test_names_in_any_script_get_a_slug(spark):
    names = ["緑茶 セット", "Чай", "★★★", "Mug", "Ünïted 1,000", "  ", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    slugs = [r["slug"] for r in df.select("i", slugify("name").alias("slug")).orderBy("i").collect()]
    assert slugs[0].startswith("e7b791e88cb6") and slugs[1].startswith("cha")
    assert slugs[2] == "e29885" * 3 and slugs[3:5] == ["mug", "united-1000"]
    assert slugs[5] == "" and slugs[6] is None
    assert all(slugs[:5])


def test_long_names_that_differ_at_the_end_get_different_slugs(spark):
    names = ["手作り陶器の青い花柄の茶碗 大", "手作り陶器の青い花柄の茶碗 小", "Χειροποίητη κούπα μπλε", "Χειροποίητη κούπα άσπρη"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    slugs = [r[0] for r in df.select(slugify("name")).collect()]
    assert len(set(slugs)) == 4 and all(len(x) < 100 for x in slugs)


def test_greek_kana_and_korean_names_get_readable_slugs(spark):
    want = {
        "Χειροποίητη Κούπα": "cheiropoiiti-koupa", "머그컵 350 ml": "meogeukeop-350-ml", "コーヒー カップ": "kohi-kappu",
        "きょうと しゃしん": "kyouto-shashin", "緑茶 セット": "e7b791e88cb6-setto", "Mug 緑": "mug", "Чай": "chai",
    }
    df = spark.createDataFrame([(n,) for n in want], "name string")
    assert {r["name"]: r["slug"] for r in df.select("name", slugify("name").alias("slug")).collect()} == want


def test_entities_decode_like_html_5(spark):
    texts = [f"a{'&' + name} b" for name in html5 if name.endswith(";")]
    texts += ["1&comma;2", "&NotEqualTilde;", "&amp;comma;", "&unknown; &", "&#44;&#x2C;", "&;", "plain", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", decode_entities("t").alias("got")).collect():
        assert row["got"] == (None if row["t"] is None else unescape(row["t"])), row["t"]


@pytest.mark.parametrize("zone",["UTC", "America/Toronto", "Asia/Tokyo"])
def test_weeks_and_months_are_utc_in_any_session(spark, zone):
    stamps = ["2026-03-01T00:00:00", "2026-02-28T23:59:59.999999", "2026-03-02T00:00:00", "1969-12-31T23:00:00"]
    moments = [dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc) for s in stamps]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(m,) for m in moments], "t timestamp")
        rows = df.select(utc_date("t").alias("day"), utc_week("t").cast("double").alias("week")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for moment, row in zip(moments, rows):
        monday = moment.date() - dt.timedelta(days=moment.weekday())
        assert row["day"] == moment.date()
        assert row["week"] == dt.datetime(monday.year, monday.month, monday.day, tzinfo=dt.timezone.utc).timestamp()
