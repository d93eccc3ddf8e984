"""Column expressions for splitting text into words, shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"

#: Every ASCII character that is neither a digit nor a lower-case letter.
NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; letters beyond ASCII stay as they are.

    Plain ASCII text takes the built-in ``lower``, which gives the same and is faster.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alnum_words(text: Column) -> Column:
    """Array of lower-cased runs of digits, ASCII letters and non-ASCII characters; null gives []."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_ALNUM + "+"), "")


def count_words(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> DataFrame:
    """``word, n``: how often each word of a short list stands in all texts."""
    words = docs.select(F.explode(alnum_words(F.col(text_col))).alias("word"))
    return words.where(F.col("word").isin(vocabulary)).groupBy("word").agg(F.count("*").alias("n"))
