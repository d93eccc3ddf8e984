"""Small corpora for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_docs(spark: SparkSession, texts: list, ids: list | None = None, source=None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en", source(k) if source else f"src{k % 3}", len(t or "")) for k, (i, t) in enumerate(zip(ids, texts))],
        SCHEMA)


def real_docs(spark: SparkSession, name: str = "documents", scale: str = "sf0.01") -> DataFrame:
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def alnum_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def space_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
