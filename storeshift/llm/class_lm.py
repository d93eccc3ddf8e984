"""Scoring texts with a class-based bigram language model.

Exchange clustering puts words into classes so that the class of a word tells most about
the class of the next. The most frequent words are exchanged one by one. Then all other
words that are seen often enough, however many, move in parallel sweeps, each to the class that fits best
between its neighbours. A text's probability is the product of P(class | class before) and
P(word | class), each smoothed. The counts and classes of a bounded dictionary of frequent
words travel to the tasks; the tokens of all other words meet theirs in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.session import stage_table

#: Words whose counts every task holds (about 20 MB).
DICTIONARY = 100_000

#: Words that are exchanged one by one, classes, and sweeps over all other words.
CLUSTERED = 1000
CLASSES = 64
SWEEPS = 2

#: How often a word must stand in the training texts to get its class from its neighbours: fewer
#: of them say more about chance than about the word.
SEEN = 5

#: Classes by the last two bytes, for words that are seen less often.
ENDINGS = 32

#: Places in the map of words outside the dictionary that are seen often enough.
MAP_SIZE = 1 << 24

#: Texts that are counted at once, and words that a task counts before it passes them on.
TEXTS = 500
COUNTED = 250_000

#: Dictionary words whose neighbour counts travel together.
BLOCK = 512

#: The end of a text counts as a token. No word can be a line feed.
END = b"\n"

#: Smoothing of the class transitions.
TRANSITION_PRIOR = 0.1


def tokens(text: bytes | None) -> list[bytes]:
    """Words between white space, A to Z lower-cased, and one end mark."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def ending_class(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-2:]) % ENDINGS


class Codes(dict):
    """Code of each token: dictionary words from 0, then one code for each ending."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.size = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.size + ending_class(word)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def dictionary_words(train: DataFrame, limit: int = DICTIONARY, text_col: str = "text") -> list[bytes]:
    """The most frequent words of all training texts, most frequent first, after the end mark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(tokens(value.as_py()))
                if len(counts) >= COUNTED:
                    yield packed(counts)
                    counts = Counter()
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        del counts[END]
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    found = (train.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit - 1))
    return [END] + [bytes(r["word"]) for r in found.select("word").collect()]


def count_training(train: DataFrame, words: list[bytes], clustered: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts over the ``codes`` of all training texts: of dictionary words, and of neighbouring symbols.

    Each of the first ``clustered`` words is a symbol, and so is each ending of the others.
    """
    symbols = clustered + ENDINGS
    symbol_of = np.concatenate([np.arange(clustered), [clustered + ending_class(w) for w in words[clustered:]],
                                clustered + np.arange(ENDINGS)]).astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, pairs = np.zeros(len(words) + ENDINGS, np.int64), np.zeros(symbols * symbols, np.int64)
        for batch in batches:
            for coded, in _slices(batch):
                # Texts follow each other, so the token before a text's first one is an end mark.
                single += np.bincount(coded, minlength=len(single))
                after = symbol_of[coded]
                pairs += np.bincount(np.concatenate([[0], after[:-1]]) * symbols + after, minlength=len(pairs))
        for start, counts in ((0, single[:len(words)]), (len(words), pairs)):
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(held + start), pa.array(counts[held])], ["cell", "n"])

    # One row per word and per pair of symbols at most, whatever the size of the corpus.
    table = (train.select("codes").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    cells = np.zeros(len(words) + symbols * symbols, np.int64)
    cells[table["cell"].to_numpy()] = table["n"].to_numpy()
    return cells[:len(words)], cells[len(words):].reshape(symbols, symbols)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, movable: int, classes: int, sweeps: int = 6) -> np.ndarray:
    """Class of each symbol: the end mark has class 0, symbols 1 to ``movable`` - 1 are clustered.

    Each word in turn moves to the class that raises the likelihood of the class bigrams
    most, until no word moves. The other symbols keep a class each.
    """
    total = 1 + classes + len(pairs) - movable
    cls = np.concatenate([[0], 1 + np.arange(movable - 1) % classes, np.arange(1 + classes, total)]).astype(np.int64)
    pairs = pairs.astype(np.float64)
    by_row = np.stack([np.bincount(cls, row, total) for row in pairs])
    table = np.stack([np.bincount(cls, column, total) for column in by_row.T], axis=1)
    options = np.arange(1, classes + 1)
    diagonal = (np.arange(classes), options)
    for _ in range(sweeps):
        moved = 0
        for w in range(1, movable):
            old, own = cls[w], pairs[w, w]
            right, left = np.bincount(cls, pairs[w], total), np.bincount(cls, pairs[:, w], total)
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            rows, columns = table[options], table[:, options].T
            more_rows, more_columns = rows + right, columns + left
            # The cell of a class with itself is in its row and its column; it counts once.
            more_rows[diagonal] += left[options] + own
            more_columns[diagonal] = rows[diagonal] = columns[diagonal] = 0
            inner = _xlogx(table[options, options])
            gain = (_xlogx(more_rows) - _xlogx(rows) + _xlogx(more_columns) - _xlogx(columns)).sum(axis=1) - inner
            for margin, tokens_of in ((table.sum(axis=1), right.sum() + own), (table.sum(axis=0), left.sum() + own)):
                gain -= _xlogx(margin[options] + tokens_of) - _xlogx(margin[options])
            best = options[gain.argmax()] if gain.max() > gain[old - 1] + 1e-6 else old
            moved += best != old
            cls[w] = best
            table[best] += right
            table[:, best] += left
            table[best, best] += own
        if not moved:
            break
    return cls


def code_texts(rows: DataFrame, words: list[bytes]) -> DataFrame:
    """``row, doc_id, held_out, codes, rare``: the code of each token, and hashes of those outside the dictionary."""
    codes, size = Codes(words), len(words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded, rare = [], []
            for value in batch.column("text"):
                held = tokens(value.as_py())
                own = codes.of(held)
                coded.append(own)
                # The low bits of a rare word's hash are its ending.
                rare.append(np.array([(xxhash.xxh64_intdigest(held[i]) // ENDINGS * ENDINGS + int(own[i]) - size) - (1 << 63)
                                      for i in np.flatnonzero(own >= size)], np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("held_out"), pa.array(coded, pa.list_(pa.int32())),
                 pa.array(rare, pa.list_(pa.int64()))], ["row", "doc_id", "held_out", "codes", "rare"])

    return stage_table(rows.mapInArrow(read, f"""row long, doc_id {rows.schema['doc_id'].dataType.simpleString()},
                                                 held_out boolean, codes array<int>, rare array<long>"""), "class-lm")


def _slices(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The list columns of a few texts at a time, each as one array."""
    for i in range(0, len(batch), TEXTS):
        yield [column.flatten().to_numpy(zero_copy_only=False) for column in batch.slice(i, TEXTS).columns]


def class_pairs(texts: DataFrame, class_of: np.ndarray, column: str) -> np.ndarray:
    """How often each class follows each other one; ``column`` lists what ``class_of`` has the classes of."""
    total = int(class_of.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(total * total, np.int64)
        for batch in batches:
            for own, in _slices(batch):
                cls = class_of[own]
                pairs += np.bincount(np.concatenate([[0], cls[:-1]]) * total + cls, minlength=len(pairs))
        held = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(pairs[held])], ["cell", "n"])

    table = texts.select(column).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(total * total, np.int64)
    pairs[table["cell"].to_numpy()] = table["n"].to_numpy()
    return pairs.reshape(total, total)


def log_transitions(pairs: np.ndarray) -> np.ndarray:
    """log10 P(class | class before), smoothed."""
    return np.log10((pairs + TRANSITION_PRIOR) / (pairs.sum(axis=1, keepdims=True) + TRANSITION_PRIOR * len(pairs)))


def seen_map(rare: DataFrame, seen: int) -> np.ndarray:
    """Whether a word (``word, n``) with the hash of each place is seen often enough."""
    places = rare.where(F.col("n") >= seen).select(F.pmod("word", F.lit(MAP_SIZE)).cast("int").alias("place")).distinct()
    held = np.zeros(MAP_SIZE, bool)
    held[places.toArrow()["place"].to_numpy()] = True
    return held


def best_classes(train: DataFrame, class_of: np.ndarray, pairs: np.ndarray, fixed: int, size: int, classes: int,
                 seen: int = SEEN, often: np.ndarray | None = None, wide: int | None = None) -> DataFrame:
    """``word, n, class``: the class that fits best for each training word but the first ``fixed``.

    A word seen less than ``seen`` times keeps the class of its ending. With the map ``often``,
    words outside the dictionary are left out if their place in it isn't marked.
    ``word`` is the code of a word in the dictionary of ``size`` words, and the hash of any other.
    Only the first ``wide`` words of the dictionary, or all of them, stand more than 65,535 times in the training texts.
    """
    total, logs = len(pairs), log_transitions(pairs)
    options = slice(1, classes + 1)
    # What one neighbour before or after a word says about its class.
    says = np.concatenate([logs[:, options], logs[options].T])
    says[:total] -= np.log10(pairs.sum(axis=0)[options] + 1)

    def chosen(word: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
        n = table[:, :total].sum(axis=1).astype(np.int64)
        own = class_of[np.where((word >= 0) & (word < size), word, size + word % ENDINGS)]
        best = np.where(n >= seen, 1 + (table @ says).argmax(axis=1), own)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(best.astype(np.int32))], ["word", "n", "class"])

    def cells_at(cls: np.ndarray, at: np.ndarray) -> np.ndarray:
        # A text ends with an end mark, which never moves: each moving word has a neighbour on both sides.
        return np.concatenate([np.where(at > 0, cls[at - 1], 0), total + cls[at + 1]])

    width = BLOCK * 2 * total
    blocks = -(-size // BLOCK)
    wide_blocks = blocks if wide is None else -(-wide // BLOCK)

    def count_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task holds one counter per word and neighbouring class, however many texts it reads: about 40 MB,
        # and as much again if all words need wide counters.
        split = wide_blocks * width
        frequent, others = np.zeros(split, np.uint32), np.zeros(blocks * width - split, np.uint16)
        for batch in batches:
            for codes, in _slices(batch):
                at = np.flatnonzero((codes >= fixed) & (codes < size))
                cells = np.tile(codes[at].astype(np.int64) * (2 * total), 2) + cells_at(class_of[codes], at)
                low = cells < split
                np.add.at(frequent, cells[low], np.uint32(1))
                np.add.at(others, cells[~low] - split, np.uint16(1))
        for start, table in ((0, frequent), (wide_blocks, others)):
            for block, counts in enumerate(table.reshape(-1, width), start):
                if counts.any():
                    # Most counts are small: with their high bytes together, they compress to a few bits each.
                    planes = counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block], pa.int32()), pa.array([pa.compress(planes, "zstd", asbytes=True)])], ["block", "counts"])

    def choose_dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by block, so a task adds up one block at a time.
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for block, held in groupby(rows, key=itemgetter(0)):
            counts = np.zeros(width, np.int64)
            for _, packed in held:
                planes = np.frombuffer(pa.decompress(packed, width * 4, "zstd", asbytes=True), np.uint8)
                counts += np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()
            table = counts.reshape(BLOCK, 2 * total)
            words = np.flatnonzero(table.any(axis=1))
            yield chosen(block * BLOCK + words, table[words].astype(np.float64))

    def count_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, rare in _slices(batch):
                at = np.flatnonzero(codes >= size)
                if often is not None:
                    moves = often[rare % MAP_SIZE]
                    at, rare = at[moves], rare[moves]
                cells = cells_at(class_of[codes], at)
                found = pa.table({"word": np.tile(rare, 2), "cell": cells.astype(np.int32)}).group_by(
                    ["word", "cell"]).aggregate([([], "count_all")]).rename_columns(["word", "cell", "n"])
                yield from found.to_batches()

    def choose_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("held")
            cells, counts = (held.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            table = np.zeros((len(batch), 2 * total))
            table[np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy()), cells] = counts
            yield chosen(batch.column("word").to_numpy(), table)

    schema = "word long, n long, class int"
    frequent = train.select("codes").mapInArrow(count_dictionary, "block int, counts binary").repartition("block").sortWithinPartitions(
        "block").mapInArrow(choose_dictionary, schema)
    others = train.select("codes", "rare").mapInArrow(count_others, "word long, cell int, n long").groupBy(
        "word", "cell").agg(F.sum("n").alias("n"))
    others = others.groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("held")).mapInArrow(choose_others, schema)
    return stage_table(frequent.unionByName(others), "word-classes")


def classed_texts(coded: DataFrame, rare: DataFrame, class_of: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, log_counts, classes`` for every text."""
    size = len(counts)
    log_counts = np.concatenate([np.log10(counts + 1), np.zeros(ENDINGS)])
    known = np.concatenate([counts > 0, np.zeros(ENDINGS, bool)])
    met = coded.select("row", F.posexplode("rare").alias("at", "word")).join(rare, "word").groupBy("row").agg(
        F.collect_list(F.struct("at", "n", "class")).alias("met"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_tokens", "n_known", "log_counts", "classes")}
            for codes, found in zip(batch.column("codes"), batch.column("met")):
                codes = codes.values.to_numpy()
                cls, n_known, logs = class_of[codes], int(known[codes].sum()), float(log_counts[codes].sum())
                if found.is_valid:
                    at, n, own = (found.values.field(k).to_numpy() for k in range(3))
                    cls[np.flatnonzero(codes >= size)[at]] = own
                    n_known, logs = n_known + len(n), logs + float(np.log10(n + 1).sum())
                for values, value in zip(out.values(), (len(codes), n_known, logs, cls)):
                    values.append(value)
            columns = [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns],
                                             ["doc_id", "held_out", *out])

    return stage_table(coded.select("row", "doc_id", "held_out", "codes").join(met, "row", "left").mapInArrow(
        read, f"""doc_id {coded.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long,
                  log_counts double, classes array<int>"""), "classed-texts")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                dictionary: int = DICTIONARY, clustered: int = CLUSTERED, classes: int = CLASSES,
                seen: int = SEEN) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, unigram_score, score``.
    ``score`` is the model's log10 probability of the text, ``unigram_score`` that of a
    unigram model with add-one smoothing; ``n_known`` tokens occur in the training texts.
    A null or empty text is one end mark. Repeated rows count and are scored each on its
    own. With nothing to learn from, all words are unknown; an empty table gives an empty result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       held_out.alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    words = dictionary_words(rows.where("not held_out"), dictionary)
    size, fixed = len(words), min(clustered, len(words))
    coded = code_texts(rows, words)
    train = coded.where("not held_out")
    counts, pairs = count_training(train, words, fixed)
    cls = exchange_clusters(pairs, fixed, classes)
    class_of = np.concatenate([cls[:fixed], cls[fixed:][[ending_class(w) for w in words[fixed:]]] if size > fixed
                               else np.zeros(0, np.int64), cls[fixed:]])
    # Words that are seen too rarely to move are counted once and stay out of the sweeps.
    counted = stage_table(train.select(F.explode("rare").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "rare-words")
    often = seen_map(counted, seen)
    # The dictionary lists words from frequent to rare, after the end mark.
    wide = 1 + int((counts[1:] > 65_535).sum())
    for _ in range(SWEEPS):
        placed = best_classes(train, class_of, class_pairs(train, class_of, "codes"), fixed, size, classes, seen, often,
                              wide)
        moved = placed.where(F.col("word").between(0, size - 1)).toArrow()
        class_of[moved["word"].to_numpy()] = moved["class"].to_numpy()
    endings = F.array(*[F.lit(int(c)) for c in class_of[size:]])
    rare = stage_table(counted.join(placed.select("word", "class"), "word", "left").select(
        "word", "n", F.coalesce("class", F.get(endings, F.pmod("word", F.lit(ENDINGS)).cast("int"))).alias("class")), "rare-classes")

    # Distinct training words in each class; a class also keeps a share for one unseen word.
    kinds = np.bincount(class_of[:size][counts > 0], minlength=class_of.max() + 1)
    for r in rare.groupBy("class").count().collect():
        kinds[r["class"]] += r["count"]

    texts = classed_texts(coded, rare, class_of, counts)
    pairs = class_pairs(texts.where("not held_out"), np.arange(len(kinds)), "classes")
    logs, class_tokens = log_transitions(pairs), pairs.sum(axis=0)
    sizes = np.log10(class_tokens + kinds + 1)
    train_tokens, train_words = int(class_tokens.sum()), int(kinds.sum())

    @F.pandas_udf("double")
    def log_classes(lists: pd.Series) -> pd.Series:
        return pd.Series([float(logs[np.concatenate([[0], own[:-1]]), own].sum() - sizes[own].sum()) for own in lists], dtype=float)

    return texts.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(train_tokens + train_words + 1)).alias("unigram_score"),
        (F.col("log_counts") + log_classes("classes")).alias("score"))
