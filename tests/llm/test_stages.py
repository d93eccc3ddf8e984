"""Stages of the corpus pipeline on small made-up tables."""

from pyspark.sql import functions as F

from storeshift.llm import stages

from .corpus import make_docs


def test_a_text_with_a_fifth_appended_is_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(120)]
    docs = make_docs(spark, [" ".join(words[:100]), " ".join(words), " ".join(words[60:])])
    assert sorted(r["doc_id"] for r in stages.keep_one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_documents_with_letters_stay_if_no_language_is_given(spark):
    docs = make_docs(spark, ["clean text", "é", None, "", "12 !?"]).withColumn("lang", F.lit(None).cast("string"))
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
