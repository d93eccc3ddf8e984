"""Grouping of spelling variants: words that differ by one letter from a more frequent word.

Two words are one edit apart if their common prefix and their common suffix together reach
the length of the longer word, less one. Then one of the two covers half of that length, so
words meet only under equal first or last halves. The words under a half are cut into blocks
of bounded size, and each pair of blocks is one *tile*: a padded matrix of code points in
which all words are compared at once.
"""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.session import stage_table

#: Shorter and rarer words are left out.
MIN_CHARS = 5
MIN_COUNT = 3

#: How much more frequent the form of a word must be.
FORM_RATIO = 2

#: Words in a block, about, and letters that are compared at once.
BLOCK = 512
CELLS = 1 << 22

#: Words that a task counts before it passes them on.
COUNTED = 250_000

#: One in so many runs of letters, chosen by a checksum of document and run, loses a letter.
SLIP = 97

_FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_RUN = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, slip: int = SLIP) -> DataFrame:
    """``word, n`` over all documents (``doc_id, text``), with the letters that slips delete."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                runs = _RUN.findall(text.lower() if text.isascii() else text.translate(_FOLD))
                counts.update(runs)
                start = zlib.crc32(f"{doc_id}:".encode())
                for run in set(runs):
                    h = zlib.crc32(run.encode(), start)
                    if h % slip == 0:
                        n, at = runs.count(run), h % len(run)
                        counts[run] -= n
                        counts[run[:at] + run[at + 1:]] += n
                if len(counts) >= COUNTED:
                    yield packed(counts)
                    counts = Counter()
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(words: DataFrame, block: int) -> DataFrame:
    """``longer, half, side, members``: the words of two blocks, or of one, by falling count.

    ``longer`` is the length of the longer word of the pairs that are looked for in the tile.
    """
    keyed = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")).select(
        "word", "n", "longer", F.expr("longer div 2").cast("int").alias("half")).select(
        "word", "n", "longer", "half", F.explode(F.array(
            F.struct(F.lit("first").alias("side"), F.expr("left(word, half)").alias("key")),
            F.struct(F.lit("last").alias("side"), F.expr("right(word, half)").alias("key")))).alias("k")).select(
        "word", "n", "longer", "half", "k.side", "k.key")
    group = ["longer", "side", "key"]
    # A pair needs two words, and one of the full length.
    sizes = keyed.groupBy(*group).agg(F.count("*").alias("size"), F.max(F.length("word")).alias("most")).where(
        "size > 1 and most = longer").select(*group, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    dealt = keyed.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return met.groupBy(*group, "half", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "own"))).alias("members")).select(
        "longer", "half", "side", (F.col("i") != F.col("j")).alias("mixed"), "members")


def _first_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row of ``left`` and of ``right``, the first column in which they differ (0 if none)."""
    return (left[:, None, :] != right[None, :, :]).argmax(axis=2)


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, best_n, best``: how many words are one edit away, and the most frequent of them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tile in range(len(batch)):
                longer, half, side, mixed, members = (column[tile] for column in batch.columns)
                longer, half, members = longer.as_py(), half.as_py(), members.values
                less, names, own = (members.field(k) for k in range(3))
                texts = [name.encode("latin-1") for name in names.to_pylist()]
                counts, own, lengths = -less.to_numpy(), own.to_numpy(), np.fromiter(map(len, texts), np.int64, len(texts))
                # Padded to one length, so a shorter word differs from a longer one at its end at the latest.
                ahead, back = (np.frombuffer(b"".join(x.ljust(longer, b"\0") for x in order), np.uint8).reshape(-1, longer)
                               for order in (texts, [x[::-1] for x in texts]))
                step = max(1, CELLS // (longer * len(texts)))
                for start in range(0, len(texts), step):
                    part = slice(start, start + step)
                    prefix = _first_difference(ahead[part], ahead)
                    near = prefix + _first_difference(back[part], back) >= longer - 1
                    near &= (lengths[part, None] == longer) | (lengths == longer)
                    near[np.arange(len(near)), start + np.arange(len(near))] = False
                    if mixed.as_py():
                        near &= own[part, None] != own
                    if side.as_py() == "last":
                        # Words that share their first half too have met under that one.
                        near &= prefix < half
                    n_near = near.sum(axis=1)
                    # Members stand by falling count, so the first near one is the best.
                    for row in np.flatnonzero(n_near):
                        best = near[row].argmax()
                        found.append((texts[start + row], n_near[row], counts[best], texts[best]))
            if found:
                word, n_near, best_n, best = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.decode("latin-1") for x in word]), pa.array(n_near, pa.int64()), pa.array(best_n, pa.int64()),
                     pa.array([x.decode("latin-1") for x in best])], ["word", "n_near", "best_n", "best"])

    found = _tiles(words, block).mapInArrow(compare, "word string, n_near long, best_n long, best string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b"))
    return best.select("word", "n_near", (-F.col("b.less")).alias("best_n"), "b.best")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms (``word, form``) lead in the end.

    Each round doubles the steps that are taken. As counts grow along a chain, chains are short.
    """
    reached = stage_table(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = stage_table(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_count: int = MIN_COUNT, slip: int = SLIP, block: int = BLOCK) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    Words are runs of letters A to Z and U+00C0 to U+00FF, with A to Z lower-cased. So that there
    are slips of the pen to find, one in ``slip`` runs of a document loses a letter first.
    ``form`` is the most frequent of the ``n_near`` words that are one letter away, if it is twice
    as frequent as the word; of equal ones, the first in code-point order. ``root`` follows the
    forms to the end.

    A null text has no words; a null id is the text ``None`` to the checksum. Repeated rows count
    each time. An empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = stage_table(count_words(texts, slip).where((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "words")
    near = words.join(near_words(words, block), "word", "left")
    has_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    formed = stage_table(near.select("word", F.when(has_form, F.col("best")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(has_form, F.col("best_n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
