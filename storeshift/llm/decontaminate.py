"""Finding benchmark passages in a corpus with a prefix-filtered set join.

An item occurs in a document where one of its windows, 13 consecutive words, stands
there word for word. A window can only occur where all its words do, so its rarest word
is a sufficient prefix: the words of the corpus are joined with these few rare words
alone. The word's place in the window then gives the only place where the window could
start, which must lie inside the document, and the words there are compared one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeshift.llm.text import alnum_words
from storeshift.session import stage_table

WINDOW_WORDS = 13

#: Windows sent to every task at once (about 300 bytes each). More are joined in several passes.
WINDOWS_PER_PASS = 200_000

#: Ids of contaminated documents sent to every task at most; more are joined by shuffling.
BROADCAST_IDS = 1_000_000


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """``item_id, words``: every run of ``window`` words; an item with fewer words is one window."""
    words = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"),
                         alnum_words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return words.select("item_id", "all", start.alias("at")).select("item_id", F.slice("all", "at", window).alias("words"))


def rare_words(windows: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the window's rarest word in the corpus (``rare``) and its place in the window (``at``, from 0)."""
    vocabulary = windows.select(F.explode("words").alias("rare")).distinct()
    if vocabulary.count() <= 10 * WINDOWS_PER_PASS:
        vocabulary = F.broadcast(vocabulary)
    counts = (docs.select(F.explode(alnum_words(F.col(text_col))).alias("rare")).join(vocabulary, "rare")
              .groupBy("rare").agg(F.count("*").alias("n")))
    each = windows.select("window", F.posexplode("words").alias("at", "rare")).join(counts, "rare", "left")
    first = each.groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "rare", "at")).alias("first"))
    return windows.join(first, "window").select("window", "words", "first.rare", "first.at")


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Where the items' windows occur in the documents.

    Returns two tables: ``row, doc_id, n_words`` for every document, and ``row, start,
    end, item_id`` for every occurrence (words from 0, end exclusive).
    """
    named = stage_table(item_windows(items, window).withColumn("window", F.xxhash64("words")), "item-windows")
    distinct = stage_table(rare_words(named.select("window", "words").distinct(), docs, text_col), "item-windows")
    passes = max(1, math.ceil(distinct.count() / WINDOWS_PER_PASS))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       alnum_words(F.col(text_col)).alias("doc_words"))
    if passes > 1:
        rows = stage_table(rows, "document-words")
    each = rows.select("*", F.size("doc_words").alias("n_words"), F.posexplode_outer("doc_words").alias("i", "word"))
    begin = F.col("i") - F.col("at")
    found = None
    for k in range(passes):
        part = distinct.where(F.pmod("window", F.lit(passes)) == k)
        hits = each.join(F.broadcast(part), (F.col("word") == F.col("rare")) & (begin >= 0)
                         & (begin + F.size("words") <= F.col("n_words"))
                         & (F.slice("doc_words", F.greatest(begin, F.lit(0)) + 1, F.size("words")) == F.col("words")), "left")
        # The first word's row stays without a match too: it carries the document.
        hits = hits.where("window is not null or coalesce(i, 0) = 0").select(
            "row", "doc_id", "n_words", "window", begin.alias("start"), (begin + F.size("words")).alias("end"))
        found = hits if found is None else found.unionByName(hits)
    found = stage_table(found, "passages")
    documents = found.select("row", "doc_id", "n_words").distinct()
    places = found.where("window is not null").join(named.select("window", "item_id").distinct(), "window")
    return documents, places.select("row", "start", "end", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every document.

    ``n_hit`` counts the words inside any occurrence of a window, each once; ``item_ids``
    lists the items found, as sorted strings. Null and empty texts have no words, and an
    item without words occurs nowhere. An item without an id is listed as an empty
    string. Repeated rows are judged each on its own; an empty table gives an empty result.
    """
    documents, places = find_passages(docs, items, window, id_col, text_col)
    # Each span adds the words that lie beyond all spans before it.
    reached = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1))
    spans = places.select("row", "start", "end").distinct().withColumn("reached", reached)
    covered = spans.groupBy("row").agg(F.sum(F.greatest(
        F.lit(0), F.col("end") - F.greatest("start", F.coalesce("reached", F.lit(0))))).alias("n_hit"))
    held = places.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return documents.join(covered, "row", "left").join(held, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_documents(docs: DataFrame, items: DataFrame, contaminated: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` for which ``contaminated``, over ``n_words`` and ``n_hit``, isn't true.

    Rows that share an id are told apart by their texts.
    """
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("doc_id"),
                        F.col(text_col).alias("text"))
    bad = stage_table(contamination(texts, items).where(contaminated).select(
        F.col("doc_id.id").alias("_id"), F.col("doc_id.hash").alias("_hash")).distinct(), "contaminated")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    return docs.join(F.broadcast(bad) if bad.count() <= BROADCAST_IDS else bad, same, "left_anti")
