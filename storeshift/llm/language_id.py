"""Language identification with string kernels.

Two texts are similar when they share many short byte sequences: the kernel counts the
1-, 2- and 3-grams that both hold, each once, normalised by the size of both sets. A
sample of landmark texts stands for the training set (Nystroem), and kernel ridge
regression, one language against the rest, weighs the landmarks. As the kernel is a dot
product, landmarks and weights fold into one matrix, and a batch of texts is scored with
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

#: n-grams are hashed into 2^16 features.
FEATURE_BITS = 16

#: Rows of a matrix product: 64 texts take 16 MB.
BATCH = 64

#: Features that are folded with the landmarks' weights at once.
FOLDED = 4096

# Letters become lower case, all other ASCII characters a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def gram_features(text: str) -> np.ndarray:
    """The features of all 1- to 3-grams of a text, with repeats."""
    b = np.frombuffer(b" " + text.encode().translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(256) + b[1:]
    mix, shift = np.uint32(2654435761), np.uint32(32 - FEATURE_BITS)
    triples = ((pairs[:-1] * np.uint32(256) + b[2:]) * mix) >> shift
    return np.concatenate([(b * mix) >> shift, (pairs * mix + np.uint32(97)) >> shift, triples])


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with 1 for each feature that it has, scaled to length 1."""
    found = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, text in zip(found, texts):
        row[gram_features(text)] = 1
    found /= np.sqrt(found.sum(axis=1, keepdims=True))
    return found


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its score, from 0 to 1."""
        best, scores = [], []
        for i in range(0, len(texts), BATCH):
            margins = presence(texts[i:i + BATCH]) @ self.weights + self.bias
            best += [self.languages[k] for k in margins.argmax(axis=1)]
            scores.append(np.clip((margins.max(axis=1) + 1) / 2, 0, 1))
        return best, np.concatenate(scores) if scores else np.zeros(0)


def fit(texts: list[str], labels: list[str], landmarks: int = 300, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression on the Nystroem features of ``landmarks`` of the texts.

    Landmarks are dealt to the languages in turn, so that a rare language has some too.
    """
    languages = sorted(set(labels))
    by_language = [[i for i, x in enumerate(labels) if x == lang] for lang in languages]
    turns = [own[k] for k in range(max(map(len, by_language), default=0)) for own in by_language if k < len(own)]
    marks = presence([texts[i] for i in turns[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * max(values.max(initial=0), 1e-12)
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([presence(texts[i:i + BATCH]) @ marks.T for i in range(0, len(texts), BATCH)]) @ root
    target = np.array([[1.0 if x == lang else -1.0 for lang in languages] for x in labels])
    # Every language weighs the same in the fit, whatever its share of the sample.
    weight = np.array([1 / len(by_language[languages.index(x)]) for x in labels])[:, None]
    weight /= weight.sum()
    centre, middle = (weight * mapped).sum(axis=0), (weight * target).sum(axis=0)
    x, y = mapped - centre, target - middle
    solved = np.linalg.solve(x.T @ (weight * x) + ridge * np.eye(x.shape[1]) / len(marks), x.T @ (weight * y))
    # A few features at a time: the product is in double precision, and all landmarks at once would take 150 MB.
    folded = root @ solved
    weights = np.concatenate([(marks[:, i:i + FOLDED].T @ folded).astype(np.float32) for i in range(0, marks.shape[1], FOLDED)])
    return LanguageModel(languages, weights, middle - centre @ solved)


def fit_documents(docs: DataFrame, sample: int = 2000, sample_bytes: int = 1 << 26, text_col: str = "text",
                  lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit on at most ``sample`` labelled documents of ``sample_bytes`` together, the same ones in each run.

    Rows without a language or without a letter are left out, and so are texts that don't fit
    into what is left of the bytes; the texts that are used count whole. None if nothing is left.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.xxhash64(F.lit(5), id_col).alias("h")).where(F.col("lang").isNotNull())
    share, total = 2 * sample, labelled.count()
    while total:
        # Hashes are spread evenly, so a limit on them lets about ``share`` rows through, over all tasks.
        limit = min(-(1 << 63) + share * (1 << 64) // total, (1 << 63) - 1)
        near = labelled.where((F.col("h") <= limit) & F.col("text").rlike(r"\p{L}"))
        sizes = near.select("h", "lang", F.octet_length("text").alias("size")).orderBy("h", "lang", "size").limit(sample).collect()
        if len(sizes) == sample or share >= total:
            break
        share *= 4
    else:
        return None
    fitting, left = set(), sample_bytes
    for r in sizes:
        if r["size"] <= left:
            fitting.add((r["h"], r["lang"], r["size"]))
            left -= r["size"]
    if not fitting:
        return None
    # Rows that repeat an id, a language and a size are one document here.
    chosen = docs.sparkSession.createDataFrame(list(fitting), "h long, lang string, size int")
    rows = near.withColumn("size", F.octet_length("text")).join(F.broadcast(chosen), ["h", "lang", "size"]).groupBy(
        "h", "lang", "size").agg(F.min("text").alias("text")).orderBy("h", "lang", "size").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` for a text column.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    if there was nothing to learn from. The whole text counts, however long it is.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = texts.map(has_letter).to_numpy(bool)
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
            if known.any():
                lang, score = model.predict(list(texts[known]))
                out.loc[known, "lang"], out.loc[known, "score"] = lang, score.astype(float)
            yield out

    return judge(text)
