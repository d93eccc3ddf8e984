"""Near-duplicate detection with word shingles, MinHash signatures and banding.

A text becomes a set of word 3-grams (the word set for texts under three words),
each hashed to 64 bits. ``bands * rows`` MinHash values summarise a set; two texts
become a candidate pair when all ``rows`` values of any band agree, which happens
with probability ``1 - (1 - s**rows)**bands`` for Jaccard similarity ``s``
(20 bands of 5: 0.99999998 at s = 0.9, 0.05 at s = 0.3). Candidates are then scored
with the exact Jaccard of their hashed shingle sets, so no pair is reported on the
estimate alone. Signatures are computed with NumPy inside tasks; pairing and
scoring are built-in joins and array expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeshift.functions.vectorized import band_keys_series
from storeshift.operators.blocks import compare_blocks, holders, picked, spans
from storeshift.session import stage_table

# What one task holds of each side of ``best_matches``, give or take.
QUERY_TOKENS_PER_BLOCK = 250_000
MEMORY_TOKENS_PER_BLOCK = 4_000_000


def words(text: Column) -> Column:
    """Lower-cased words of a text with HTML tags removed."""
    no_tags = F.regexp_replace(F.lower(text), r"<[^>]*>", "")
    return F.filter(F.split(no_tags, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, n: int = 3, sep: str = " ") -> Column:
    """Distinct hashed word n-grams; the hashed word set when there are fewer than n words.

    The n-grams come from zipping the word array with copies of itself shifted by
    1..n-1, so the array is read a fixed number of times, not once per n-gram.
    """
    grams = tokens
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(tokens, k + 1, F.size(tokens)),
                           lambda left, right: F.concat(left, F.lit(sep), right))
    grams = F.filter(grams, lambda g: g.isNotNull())
    chosen = F.when(F.size(tokens) >= n, grams).otherwise(tokens)
    return F.array_distinct(F.transform(chosen, lambda g: F.xxhash64(g)))


def band_keys(sets: Column, bands: int, rows: int) -> Column:
    """One 64-bit key per band of the set's MinHash signature (``bands * rows`` values).

    Computed with NumPy inside the task, one vectorised pass per set; multiply-add
    hashes over 64-bit integers serve as the random permutations.
    """
    def keys(col: pd.Series) -> pd.Series:
        return band_keys_series(col, bands, rows)
    return F.pandas_udf(keys, T.ArrayType(T.LongType()))(sets)


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(docs: DataFrame, group: str, threshold: float = 0.8,
                  bands: int = 20, rows: int = 5, partitions: int | None = None) -> DataFrame:
    """Pairs (id_a < id_b) of one ``group`` whose shingle sets have Jaccard >= threshold.

    ``docs`` has ``id``, ``group`` and ``set`` (array of hashed shingles, non-empty).
    Identical sets are grouped first so each distinct set is banded once; pairs inside
    a group of identical sets are exact (similarity 1) and come from that group alone.
    """
    spark = docs.sparkSession
    partitions = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                   spark.sparkContext.defaultParallelism)
    # the sets feed five branches below: build them once and stage them in the
    # checkpoint folder instead of re-reading and re-tokenizing the text per branch
    fp = stage_table(docs.withColumn("_fp", F.xxhash64(F.array_sort("set"))), "similarity-sets")
    reps = fp.groupBy(group, "_fp").agg(F.min("id").alias("_rep"), F.first("set").alias("set"))
    # signatures are CPU-bound on small rows: spread them over explicit partitions
    spread = reps.select(group, "_rep", "set").repartition(partitions, "_rep")
    keyed = spread.select(group, "_rep", F.posexplode(band_keys(F.col("set"), bands, rows)).alias("band", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cand = a.join(b, [F.col(f"a.{group}") == F.col(f"b.{group}"), F.col("a.band") == F.col("b.band"),
                      F.col("a.key") == F.col("b.key"), F.col("a._rep") < F.col("b._rep")]) \
        .select(F.col(f"a.{group}").alias(group), F.col("a._rep").alias("rep_a"),
                F.col("b._rep").alias("rep_b")).distinct()
    sets = reps.select(group, "_rep", "set")
    scored = (cand.join(sets.withColumnRenamed("_rep", "rep_a").withColumnRenamed("set", "set_a"), [group, "rep_a"])
                  .join(sets.withColumnRenamed("_rep", "rep_b").withColumnRenamed("set", "set_b"), [group, "rep_b"])
                  .select(group, "rep_a", "rep_b", jaccard(F.col("set_a"), F.col("set_b")).alias("similarity"))
                  .where(F.col("similarity") >= threshold))
    members = fp.join(reps.select(group, "_fp", "_rep"), [group, "_fp"]).select(group, "_rep", "id")
    ma = members.withColumnRenamed("_rep", "rep_a").withColumnRenamed("id", "x")
    mb = members.withColumnRenamed("_rep", "rep_b").withColumnRenamed("id", "y")
    across = scored.join(ma, [group, "rep_a"]).join(mb, [group, "rep_b"]) \
        .select(group, F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    inside = ma.alias("p").join(ma.alias("q"), [F.col(f"p.{group}") == F.col(f"q.{group}"),
                                                F.col("p.rep_a") == F.col("q.rep_a"), F.col("p.x") < F.col("q.x")]) \
        .select(F.col(f"p.{group}").alias(group), F.col("p.x").alias("id_a"), F.col("q.x").alias("id_b"),
                F.lit(1.0).alias("similarity"))
    return across.unionByName(inside)


def title_key(text: Column) -> Column:
    """A title for matching: lower case, HTML tags removed, runs of spaces as one."""
    no_tags = F.regexp_replace(F.lower(text), r"<[^>]*>", "")
    return F.trim(F.regexp_replace(no_tags, r"\s+", " "))


def char_shingles(text: Column, n: int = 3) -> Column:
    """Distinct hashed character n-grams of a text (the characters when it is shorter)."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return shingles(chars, n, sep="")


def best_matches(queries: DataFrame, memory: DataFrame, group: str, threshold: float) -> DataFrame:
    """For each query set, the memory entry with the highest Jaccard >= threshold.

    ``queries`` has ``group``, ``qkey`` and ``set``; ``memory`` has ``group``, ``mkey``
    and ``set``; keys are unique within a group and sets are non-empty. Every query is
    scored exactly against every entry that shares a token with it, so no match is
    missed; ties go to the smallest ``mkey``. Returns ``group``, ``qkey``, ``mkey`` and
    ``similarity``.
    """
    types = {f.name: f.dataType.simpleString() for f in [*queries.schema, *memory.schema]}
    tokens = F.sum(F.size("set"))
    found = compare_blocks(
        queries, "qkey", tokens / QUERY_TOKENS_PER_BLOCK, memory, "mkey", tokens / MEMORY_TOKENS_PER_BLOCK, group,
        lambda asked, known: closest(asked, known, group, threshold),
        f"{group} {types[group]}, qkey {types['qkey']}, mkey {types['mkey']}, similarity double")
    best = found.groupBy(group, "qkey").agg(
        F.max(F.struct("similarity", (-F.col("mkey")).alias("neg_key"))).alias("_b"))
    return best.select(group, "qkey", (-F.col("_b.neg_key")).alias("mkey"), F.col("_b.similarity").alias("similarity"))


def closest(queries: pd.DataFrame, memory: pd.DataFrame, group: str, threshold: float) -> pd.DataFrame:
    """The most similar of ``memory`` for each of ``queries`` that has one at the threshold."""
    memory = memory.sort_values("mkey", ignore_index=True)
    sizes = memory["set"].map(len).to_numpy()
    token, owner, _ = holders(memory["set"])
    best, similarity = np.zeros(len(queries), np.int64), np.zeros(len(queries))
    for i, tokens in enumerate(queries["set"]):
        common = np.bincount(picked(owner, spans(token, tokens)), minlength=len(memory))
        scores = common / (sizes + len(tokens) - common)
        best[i] = scores.argmax()
        similarity[i] = scores[best[i]]
    found = pd.DataFrame({group: queries[group].to_numpy(), "qkey": queries["qkey"].to_numpy(),
                          "mkey": memory["mkey"].to_numpy()[best], "similarity": similarity})
    return found[similarity >= threshold]
