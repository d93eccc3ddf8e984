"""Removal of lines that many documents share, such as menus, notices and page footers.

Lines are exploded, normalised and hashed; the documents that hold a hash are counted,
and lines held by too many are dropped everywhere but in one document. Only hashes and
positions are shuffled for that. Each text is then put together again from the runs of
lines between the dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.llm.text import lower_ascii
from storeshift.session import stage_table

#: Shorter lines are never dropped, and neither are lines that fewer documents hold.
MIN_CHARS = 40
MIN_DOCS = 5

_EDGE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _long_lines(rows: DataFrame, min_chars: int, *keep: str) -> DataFrame:
    """``doc_id, at, h1, h2`` and the columns to keep for each line with enough characters."""
    lines = rows.select("doc_id", *keep, F.posexplode(_lines(lower_ascii(F.col("text")))).alias("at", "line"))
    key = F.btrim("line", F.lit(_EDGE_SPACE))
    # Two hashes of 64 bits, so that different lines don't meet by chance in a large corpus.
    return lines.where(F.length(key) >= min_chars).select(
        "doc_id", *keep, "at", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def repeated_lines(rows: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``h1, h2, keep_id``: lines that ``min_docs`` documents hold, and the largest id among these."""
    # Grouped by document first, a line of a third of all documents is counted by many tasks.
    held = _long_lines(rows, min_chars).groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("held"))
    return held.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keep_id")).where(
        F.col("docs") >= min_docs).select("h1", "h2", "keep_id")


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the sorted positions that are dropped."""
    def run(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), run))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row: its text without lines that many documents share.

    Lines are equal if they are so without white space at both ends and with A to Z
    lower-cased. A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays only in the one with the largest id, there with all its repeats.

    A null or empty text is one empty line. Rows with one id count as one document, and so
    do all rows without an id; the latter never are the one that keeps a line. Repeated rows
    all stay, with the same text. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    # Once written, its size is known: it is sent to all tasks if small, else the partitions of hot lines are split.
    repeated = stage_table(repeated_lines(rows, min_chars, min_docs), "repeated-lines")
    found = _long_lines(rows, min_chars, "text_hash").join(repeated, ["h1", "h2"])
    # Repeated rows have the same positions, so a set holds each once.
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    same = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    lines, none = _lines(F.col("text")), F.col("dropped").isNull()
    return rows.join(dropped, same, "left").select(
        "doc_id", F.when(none, F.col("text")).otherwise(F.array_join(_without(lines, F.col("dropped")), "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.when(none, 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))
