"""Collocations: the phrases of each language whose words stand together far more often than by chance.

A phrase is cut in two at its weakest place. Its score compares how often it occurs with how
often its two parts would meet by chance. The best phrases are found best first:

- A phrase can't score more than ``1000 * n / f``, where ``f`` is the count of its first word
  or of its last one, and ``n`` the number of all words. So rare words promise most, and phrases
  grow from the *frontier*: words with a count up to a limit, at one end of a phrase at least.
- A longer phrase is only counted where the pairs of words in it are frequent enough themselves.
- When the last wanted score of a language is above the bound of all words outside the
  frontier, no other phrase can enter the result or tie with it. Otherwise the limit is raised.

Tasks know frequent words and pairs by fixed-size maps of their hashes. Words that share a place
there with others only cause extra counting: all results come from exact counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeshift.session import stage_table

#: Phrases have 2 to MAX_WORDS words and occur MIN_COUNT times or more; TOP of them stay for each language.
MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: Language of documents that name none.
NO_LANGUAGE = "und"

#: The first frontier has words with up to FIRST_LIMIT times the least count; each further one up to GROWTH times more.
FIRST_LIMIT = 10
GROWTH = 16

#: Places in the maps of frequent words and pairs, which take one byte each.
MAP_SIZE = 1 << 24

#: Bytes of text that are counted at once, and words that a task counts before it passes them on.
CHUNK = 1 << 22
COUNTED = 250_000

_PAIR_FACTOR = 1_000_003

# The end of a piece becomes a byte that no text holds; tabs are spaces; A to Z are lower-cased.
_END = b"\xff"
_FOLD = bytes(255 if chr(c) in ".,;:!?\n\x0b\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_and_ends(text: bytes) -> list[bytes]:
    """The words of a text in order, with an end mark after each piece."""
    return (text.translate(_FOLD) + _END).replace(_END, b" " + _END + b" ").split(b" ")


class _Codes(dict):
    """Code and hash of each word of a language; the end mark and the gap between two spaces have code 0 and 1."""

    def __init__(self, lang: str):
        super().__init__({_END: 0, b"": 1})
        self.words, self.hashes, self.start = [_END, b""], [0, 0], zlib.crc32(f"{lang}\n".encode())

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self.words)
        self.words.append(word)
        self.hashes.append(zlib.crc32(word, self.start))
        return code


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Codes, np.ndarray]]:
    """Language, codes and coded words of some texts at a time."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            codes, held, size = _Codes(lang), [], 0
            for row in np.flatnonzero(langs == lang):
                text = batch.column("text")[row].as_py()
                words = words_and_ends(text)
                held.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                size += len(text)
                if size >= CHUNK:
                    yield lang, codes, np.concatenate(held)
                    codes, held, size = _Codes(lang), [], 0
            if held:
                yield lang, codes, np.concatenate(held)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, phrase, f``: the count of each word, and of all words of a language where ``phrase`` is null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def packed() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                del own[_END], own[b""]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * (len(own) + 1), pa.string()), pa.array([*own, None], pa.binary()).cast(pa.string()),
                     pa.array([*own.values(), own.total()], pa.int64())], ["lang", "phrase", "f"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts.setdefault(lang, Counter()).update(words_and_ends(text.as_py()))
                if sum(map(len, counts.values())) >= COUNTED:
                    yield from packed()
        yield from packed()

    return texts.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _hash(word: Column) -> Column:
    return F.crc32(F.concat_ws("\n", "lang", word).cast("binary"))


def _map_of(places: DataFrame) -> np.ndarray:
    """The largest ``value`` at each ``place``; 0 where there is none."""
    table = places.groupBy((F.col("place") % MAP_SIZE).cast("int").alias("place")).agg(F.max("value").alias("value")).toArrow()
    held = np.zeros(MAP_SIZE, np.uint8)
    held[table["place"].to_numpy()] = table["value"].to_numpy()
    return held


def _runs(ids: np.ndarray, at: np.ndarray, length: int, codes: _Codes) -> tuple[list[bytes], np.ndarray]:
    """The different runs of ``length`` words that start at these places, and how often each does."""
    run = ids[at]
    for k in range(1, length):
        _, first, run, n = np.unique(run * len(codes.words) + ids[at + k], return_index=True, return_inverse=True, return_counts=True)
    words = codes.words
    return [b" ".join([words[c] for c in ids[i:i + length]]) for i in at[first]], n


def count_phrases(texts: DataFrame, lengths: range, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, f, words`` for phrases of frequent words with a frontier word at one end at least.

    ``frequent`` holds 1 for frequent words and 2 for those in the frontier. With ``pairs``,
    each pair of neighbours of which one is in the frontier must be among these.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, ids in _chunks(batches):
            ids = ids[ids != 1]
            hashes = np.array(codes.hashes, np.int64)
            kind = frequent[hashes % MAP_SIZE]
            kind[0] = 0
            kind, hashed = kind[ids], hashes[ids]
            joined = (kind[:-1] > 0) & (kind[1:] > 0)
            if pairs is not None:
                known = pairs[(hashed[:-1] * _PAIR_FACTOR + hashed[1:]) % MAP_SIZE] > 0
                joined &= known | ((kind[:-1] < 2) & (kind[1:] < 2))
            whole = joined
            for length in range(2, lengths.stop):
                if length > 2:
                    whole = whole[:-1] & joined[length - 2:]
                at = np.flatnonzero(whole & ((kind[:len(whole)] == 2) | (kind[length - 1:] == 2)))
                if length in lengths and len(at):
                    phrases, n = _runs(ids, at, length, codes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(n, pa.int64()), pa.array([length] * len(n), pa.int32())], ["lang", "phrase", "f", "words"])

    return texts.mapInArrow(count, "lang string, phrase string, f long, words int").groupBy("lang", "phrase", "words").agg(
        F.sum("f").alias("f"))


def score(a: str, n: str, l: str, r: str) -> Column:
    """``floor(1000 * a * n / (l * r))``, exact beyond 64 bits."""
    a, n, l, r = (f"cast({x} as decimal(19, 0))" for x in (a, n, l, r))
    return F.expr(f"(cast(1000 as decimal(4, 0)) * {a} * {n}) div ({l} * {r})")


def surviving_phrases(phrases: DataFrame, words: DataFrame, limits: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for phrases with both ends in the frontier that no longer one replaces.

    ``phrases`` (``lang, phrase, f, words``) and ``words`` (``lang, phrase, f``) have all counts
    that such a phrase needs; ``limits`` has ``lang, n, most`` with the largest count in the frontier.
    """
    split = phrases.withColumn("w", F.split("phrase", " "))
    # A longer phrase that is as frequent has a part, one word longer than the phrase, that is so too.
    longer = split.where("words > 2").select("lang", "f", F.explode(F.array(
        F.array_join(F.expr("slice(w, 1, words - 1)"), " "), F.array_join(F.expr("slice(w, 2, words - 1)"), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("f_longer"))
    cuts = split.join(longer, ["lang", "phrase"], "left").where("f_longer is null or f_longer < f").select(
        "lang", "phrase", F.col("f").alias("a"), "words", "w", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "words", "k", F.array_join(F.expr("slice(w, 1, k)"), " ").alias("first"),
        F.array_join(F.expr("slice(w, k + 1, words - k)"), " ").alias("rest"))
    counts = words.unionByName(phrases.drop("words"))
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]).join(limits, "lang")
    lowest = parts.groupBy("lang", "phrase", "a", "n", "words", "most").agg(
        F.min(F.struct(score("a", "n", "l", "r").alias("score"), "k", "l", "r")).alias("cut"), F.count("*").alias("cuts"),
        F.max(F.when(F.col("k") == 1, F.col("l"))).alias("f_first"),
        F.max(F.when(F.col("k") == F.col("words") - 1, F.col("r"))).alias("f_last"))
    return lowest.where("cuts = words - 1 and f_first <= most and f_last <= most").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP,
                 min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line ends, pieces into words at spaces and
    tabs; A to Z are lower-cased. ``a`` counts a phrase, ``l`` and ``r`` its parts at the cut
    with the lowest score. A phrase inside a longer one that is as frequent is left out. Equal
    scores are ordered by ``a``, then by phrase.

    A null text has no words. A null language is ``und``. Repeated rows count each time. An
    empty table, or one without frequent phrases, gives an empty result. Counts of languages
    are held by the driver; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    counted = stage_table(count_words(texts).where((F.col("f") >= min_count) | F.col("phrase").isNull()), "collocation-words")
    words = counted.where("phrase is not null")
    sizes = {r["lang"]: (r["n"], r["top_f"]) for r in counted.groupBy("lang").agg(
        F.max(F.when(F.col("phrase").isNull(), F.col("f"))).alias("n"),
        F.max(F.when(F.col("phrase").isNotNull(), F.col("f"))).alias("top_f")).collect() if r["top_f"]}

    spark, found = docs.sparkSession, None
    most = {lang: FIRST_LIMIT * min_count for lang in sizes}
    while most:
        limits = F.broadcast(spark.createDataFrame([(lang, sizes[lang][0], m) for lang, m in most.items()],
                                                   "lang string, n long, most long"))
        own = stage_table(_best_within(texts, words, limits, top, min_count), "collocations")
        last = {r["lang"]: r["score"] for r in own.where(F.col("rank") == top).collect()}
        open_limits = {}
        for lang, m in most.items():
            n, top_f = sizes[lang]
            if m < top_f and last.get(lang, -1) <= 1000 * n // (m + 1):
                # All words that can still reach or tie with the last score, or more words if there are too few phrases.
                open_limits[lang] = 1000 * n // last[lang] if last.get(lang) else m * GROWTH
        settled = own.where(F.col("lang").isin([x for x in most if x not in open_limits]))
        found = settled if found is None else found.unionByName(settled)
        most = open_limits
    return found if found is not None else spark.createDataFrame(
        [], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")


def _best_within(texts: DataFrame, words: DataFrame, limits: DataFrame, top: int, min_count: int) -> DataFrame:
    """The best phrases of the languages in ``limits`` with both ends in their frontiers."""
    texts, words = texts.join(limits.select("lang"), "lang", "left_semi").select("lang", "text"), words.join(limits.select("lang"), "lang", "left_semi")
    frequent = _map_of(words.join(limits, "lang").select(
        _hash(F.col("phrase")).alias("place"), F.when(F.col("f") <= F.col("most"), 2).otherwise(1).alias("value")))
    pairs = stage_table(count_phrases(texts, range(2, 3), frequent).where(F.col("f") >= min_count), "collocation-pairs")
    known = _map_of(pairs.select("lang", F.split("phrase", " ").alias("w")).select(
        (_hash(F.col("w")[0]) * _PAIR_FACTOR + _hash(F.col("w")[1])).alias("place"), F.lit(1).alias("value")))
    longer = count_phrases(texts, range(3, MAX_WORDS + 1), frequent, known).where(F.col("f") >= min_count)
    phrases = stage_table(pairs.unionByName(longer), "collocation-phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return surviving_phrases(phrases, words, limits).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
