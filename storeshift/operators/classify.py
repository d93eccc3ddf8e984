"""Multinomial naive Bayes over word sets, trained with aggregates and applied block by block.

Per group (a site) every training document is a set of hashed words with one or more labels.
With ``n_c`` documents of label ``c`` out of ``N``, ``n_wc`` of them holding word ``w``,
``T_c = sum_w n_wc`` and vocabulary size ``V``, a document ``d`` scores

    log(n_c / N) + sum over w in d and in the vocabulary of log((n_wc + 1) / (T_c + V))

which equals ``log(n_c / N) - L_d * log(T_c + V) + sum over shared w of log(n_wc + 1)``
with ``L_d`` the number of the document's words in the vocabulary.

Every document is scored against every label of its group, and nearly all of them share a
word. So these pairs never become rows: documents and labels are cut into blocks, each pair of
blocks is scored inside one task, and only a document's best label of each block leaves it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.operators.blocks import compare_blocks, holders, picked, spans
from storeshift.session import stage_table

# What one task holds of each side, give or take: labels, word counts of labels, words of documents.
LABELS_PER_BLOCK = 4096
COUNTS_PER_BLOCK = 2_000_000
WORDS_PER_BLOCK = 4_000_000


def train(docs: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """``docs``: (group, id, words, labels) with arrays of distinct hashed words and distinct labels.
    Returns the labels (prior, log denominator, words and their counts) and the vocabulary."""
    labelled = docs.select(group, F.explode("labels").alias("label"), "words")
    word_label = stage_table(labelled.select(group, "label", F.explode("words").alias("word"))
                             .groupBy(group, "label", "word").agg(F.count(F.lit(1)).alias("n_wc")), "label-words")
    vocab = word_label.select(group, "word").distinct()
    sizes = vocab.groupBy(group).agg(F.count(F.lit(1)).alias("V"))
    per_label = labelled.groupBy(group, "label").agg(F.count(F.lit(1)).alias("n_c"))
    totals = docs.where(F.size("labels") > 0).groupBy(group).agg(F.count(F.lit(1)).alias("N"))
    counts = word_label.groupBy(group, "label").agg(
        F.sum("n_wc").alias("T_c"), F.collect_list(F.struct("word", "n_wc")).alias("counts"))
    labels = per_label.join(totals, group).join(counts, [group, "label"], "left").join(sizes, group).select(
        group, "label", (F.log(F.col("n_c")) - F.log(F.col("N"))).alias("log_prior"),
        F.log(F.coalesce(F.col("T_c"), F.lit(0)) + F.col("V")).alias("log_denominator"),
        F.coalesce("counts.word", F.array().cast("array<long>")).alias("words"),
        F.coalesce("counts.n_wc", F.array().cast("array<long>")).alias("n_wc"))
    return stage_table(labels, "labels"), vocab


def predict(queries: DataFrame, model: tuple[DataFrame, DataFrame], group: str) -> DataFrame:
    """``queries``: (group, id, words). Best of all labels of the group per query id, with its
    log score and the number of words shared with it; ties go to the smallest label. Groups
    without training documents give no row."""
    labels, vocab = model
    words = queries.select(group, "id", F.explode_outer("words").alias("word"))
    known = words.join(vocab.withColumn("known", F.lit(True)), [group, "word"], "left") \
        .groupBy(group, "id").agg(F.collect_list(F.when(F.col("known"), F.col("word"))).alias("words"))
    known = stage_table(known, "known-words")
    types = {f.name: f.dataType.simpleString() for f in known.schema}
    found = compare_blocks(
        known, "id", F.sum(F.size("words") + 1) / WORDS_PER_BLOCK,
        labels, "label", F.greatest(F.count(F.lit(1)) / LABELS_PER_BLOCK, F.sum(F.size("words")) / COUNTS_PER_BLOCK),
        group, lambda docs, block: best_labels(docs, block, group),
        f"{group} {types[group]}, id {types['id']}, label string, score double, shared_words long")
    best = found.groupBy(group, "id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "label", "shared_words")).alias("_b"))
    return best.select(group, "id", F.col("_b.label").alias("label"), (-F.col("_b.neg")).alias("score"),
                       F.col("_b.shared_words").alias("shared_words"))


def best_labels(docs: pd.DataFrame, labels: pd.DataFrame, group: str) -> pd.DataFrame:
    """The best of ``labels`` for each of ``docs``, which all belong to one group."""
    labels = labels.sort_values("label", ignore_index=True)
    prior, denominator = labels["log_prior"].to_numpy(), labels["log_denominator"].to_numpy()
    # the labels that hold a word stand side by side
    word, owner, order = holders(labels["words"])
    evidence = np.log1p(np.concatenate(labels["n_wc"].to_list()).astype(np.float64))[order]
    best, score, shared = (np.zeros(len(docs), t) for t in (np.int64, np.float64, np.int64))
    for i, held in enumerate(docs["words"]):
        parts = spans(word, held)
        hits = picked(owner, parts)
        found = np.bincount(hits, picked(evidence, parts), len(labels))
        # rounded, so that the order of the sum doesn't decide between equal labels
        scores = np.round(prior - len(held) * denominator + found, 9)
        best[i] = scores.argmax()
        score[i], shared[i] = scores[best[i]], np.count_nonzero(hits == best[i])
    return pd.DataFrame({group: docs[group].to_numpy(), "id": docs["id"].to_numpy(),
                         "label": labels["label"].to_numpy()[best], "score": score, "shared_words": shared})
