"""Near duplicates by word shingles: an exact Jaccard join over grouped prefixes.

Two texts link when their sets of word shingles have at least a given Jaccard similarity;
by default, shingles have 4 words and the similarity is 85 percent. Shingles are ordered from
rare to frequent. Texts that link must then share a shingle among the first ones of both, their
prefixes. Three collapses keep copies from multiplying:

- texts with equal sets become one *class*;
- classes with equal prefix and size become one *group*. Groups are joined and filtered by what
  their prefixes share; only pairs of groups that pass are expanded to their classes;
- pairs inside one connected component need no comparison. So each group is first
  compared with one leader that it shares much of its prefix with. The first leaders are the
  groups whose prefixes are the most common: a text that many others were edited from has no
  rare shingles of its own, and most of its copies link to it. What remains are pairs
  across components: all of those are compared in full if they share enough of their prefixes.

The last step leaves no pair out that could link two components, so the components are exact.

Texts that only share a passage meet under its shingles as well. Each set therefore has a
*sketch*, one bit for each slot that an odd number of its shingles fall into. Two sets differ in
at least as many shingles as their sketches differ in bits, so most such pairs are ruled out
where they meet, before anything is written or compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshift.operators.components import connected_components
from storeshift.session import arrow_batches, stage_table

#: Words in a shingle, and percent: two sets link when 100 * intersection >= similarity * union.
SHINGLE_WORDS = 4
SIMILARITY = 85

#: Shingle frequencies are kept in 2^24 counters, each sent to all tasks as one byte.
COUNTER_BITS = 24

#: Counters that travel together.
PART_BITS = 12

#: Longs in the sketch of a set. 512 bits tell sets of up to about 1,400 shingles apart; larger ones go on to the other bounds.
SKETCH_LONGS = 8

#: Ids sent to every task at most; larger sets of ids are joined by shuffling.
BROADCAST_IDS = 1 << 18

#: Texts that a Python worker gets at once. Texts are long, so the usual 10,000 would take more memory than all else there.
TEXTS_PER_BATCH = 1_000

#: Classes are compared with leaders until no more than PAIRS_PER_ROW pairs per prefix row
#: remain, for LEADER_ROUNDS rounds, or until a round leaves more than PAIRS_LEFT of the pairs.
LEADER_ROUNDS = 4
PAIRS_PER_ROW = 64
PAIRS_LEFT = 0.9

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingles(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, no word is none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashed[k:len(words) - width + 1 + k]) * _FACTORS[k % len(_FACTORS)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """For each slot, whether an odd number of the hashes fall into it, packed into longs."""
    slots = 64 * SKETCH_LONGS
    held = np.bincount((hashes % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64)


def shingle_levels(docs: DataFrame, shingle_words: int) -> list[tuple[int, bytes]]:
    """How frequent the shingles of each counter are in all texts, on a logarithmic scale.

    The counters come in compressed parts; only tasks unpack them, with ``_unpacked``.
    """
    size = 1 << PART_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text counts once for a counter, and a task up to 65,535 times: enough to tell rare from frequent.
        counts = np.zeros(1 << COUNTER_BITS, np.uint16)
        for batch in batches:
            for value in batch.column(0):
                own = _counter(shingles(value.as_py(), shingle_words))
                counts[own] += counts[own] < 65_535
        # Most counts are small: with their high bytes together, they compress to a few bits each.
        planes = counts.view(np.uint8).reshape(-1, size, 2)
        parts = np.flatnonzero(counts.reshape(-1, size).any(axis=1))
        packed = [pa.compress(planes[part].T.tobytes(), "zstd", asbytes=True) for part in parts]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by part, so only one part is unpacked at a time.
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        parts, levels = [], []
        for part, own in groupby(rows, itemgetter(0)):
            total = np.zeros(size, np.int64)
            for _, packed in own:
                planes = np.frombuffer(pa.decompress(packed, 2 * size, "zstd", asbytes=True), np.uint8).reshape(2, size)
                total += np.ascontiguousarray(planes.T).view(np.uint16).ravel()
            parts.append(part)
            levels.append(pa.compress(np.minimum(np.log2(total + 1) * 4, 255).astype(np.uint8).tobytes(), "zstd", asbytes=True))
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    with arrow_batches(docs.sparkSession, TEXTS_PER_BATCH):
        rows = (docs.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
                .sortWithinPartitions("part").mapInArrow(add, "part int, levels binary").collect())
    return [(r["part"], bytes(r["levels"])) for r in rows]


def _unpacked(parts: list[tuple[int, bytes]]) -> np.ndarray:
    """The level of each counter."""
    size = 1 << PART_BITS
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    for part, packed in parts:
        levels[part * size:(part + 1) * size] = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)
    return levels


def prefixes(docs: DataFrame, parts: list[tuple[int, bytes]], shingle_words: int, similarity: int) -> DataFrame:
    """Per row: ``n`` shingles, ``set_id`` and ``group_id`` (hashes of the set, and of prefix and size), ``prefix``, ``sketch``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = _unpacked(parts)
        for batch in batches:
            sizes, sets, groups, firsts, sketches = [], [], [], [], []
            for value in batch.column("text"):
                own = shingles(value.as_py(), shingle_words)
                n = len(own)
                keep = n - -(-similarity * n // 100) + 1 if n else 0
                first = own[np.argsort(levels[_counter(own)], kind="stable")[:keep]]
                sizes.append(n)
                sets.append(xxhash.xxh3_128_digest(own.tobytes()))
                groups.append(xxhash.xxh3_128_digest(first.tobytes() + n.to_bytes(8, "little")))
                firsts.append(first.view(np.int64))
                sketches.append(sketch(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(sets, pa.binary()), pa.array(groups, pa.binary()), pa.array(firsts, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["row", "doc_id", "text_hash", "n", "set_id", "group_id", "prefix", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"""row long, doc_id {kind}, text_hash long, n long, set_id binary, group_id binary,
                                    prefix array<long>, sketch array<long>""")


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``c, shingles`` for the wanted classes (``c, text_hash``), from the texts themselves."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(value.as_py(), shingle_words).view(np.int64) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("c"), pa.array(own, pa.list_(pa.int64()))], ["c", "shingles"])

    # Copies of one text are read once.
    texts = docs.select("text_hash", "text").join(_sized(wanted), "text_hash").select("c", "text").dropDuplicates(["c"])
    with arrow_batches(docs.sparkSession, TEXTS_PER_BATCH):
        return stage_table(texts.mapInArrow(read, "c long, shingles array<long>"), "shingle-sets")


def _sized(ids: DataFrame, count: int | None = None) -> DataFrame:
    """Ids to join with wide rows: few enough go to all tasks, so that the rows needn't be shuffled.

    Every such table also passes through the driver, so joins with narrow rows leave the choice to Spark.
    """
    return F.broadcast(ids) if (ids.count() if count is None else count) <= BROADCAST_IDS else ids


def _linked(docs: DataFrame, pairs: DataFrame, classes: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose sets are similar enough."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("c")).distinct()
    wanted = stage_table(classes.select("c", "text_hash").join(met, "c", "left_semi"), "met-classes")
    sets = _sets_of(docs, wanted, shingle_words)
    left = sets.select(F.col("c").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("c").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def _may_link(n1: str, at1: str, n2: str, at2: str, similarity: int) -> str:
    """Length and positional bounds for two sets that share the shingles at these places of their prefixes."""
    return f"""100 * least({n1}, {n2}) >= {similarity} * greatest({n1}, {n2}) and
        {100 + similarity} * (1 + least({n1} - {at1}, {n2} - {at2}) - 1 + least({at1}, {at2}))
        >= {similarity} * ({n1} + {n2})"""


def _sketches_may_link(n1: str, sketch1: str, n2: str, sketch2: str, similarity: int) -> str:
    """Whether two sets can link though they differ in as many shingles as their sketches differ in bits.

    Without a sketch, they can.
    """
    bits = " + ".join(f"bit_count({sketch1}[{i}] ^ {sketch2}[{i}])" for i in range(SKETCH_LONGS))
    return f"coalesce({100 + similarity} * ({bits}) <= {100 - similarity} * ({n1} + {n2}), true)"


def _share_enough(shared: str, n1: str, n2: str, similarity: int) -> str:
    """Whether two sets can still link if their prefixes have ``shared`` shingles in common.

    Of the set whose prefix ends first, no other shingle up to there can be in both.
    """
    return f"""{100 + similarity} * ({shared} + ceil({similarity} * greatest({n1}, {n2}) / 100) - 1)
        >= {similarity} * ({n1} + {n2})"""


def _components(links: DataFrame, classes: DataFrame) -> DataFrame:
    """``classes`` with ``comp``, the smallest class that they reach by the links and by the components they are in."""
    known = classes.where("c <> comp").select(F.col("c").alias("a"), F.col("comp").alias("b"))
    found = connected_components(links.unionByName(known)).select(F.col("node").alias("c"), F.col("component").alias("comp"))
    plain = classes.drop("comp")
    return stage_table(plain.join(found, "c", "left").select(*plain.columns, F.coalesce("comp", "c").alias("comp")),
                       "near-duplicates")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, row, text_hash, component`` for every document.

    ``component_id`` is the smallest id that links reach from the document, its own
    included. A null or empty text has no shingles and links with nothing. A null id
    gives way to any other id of its component. Repeated rows are linked like other copies; an
    empty table gives an empty result. ``row`` numbers the rows of this run, ``component``
    is the smallest row of the component.
    """
    ids = _component_rows(docs, id_col, text_col, shingle_words, similarity)
    least = ids.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return ids.join(least, "component").select("doc_id", "n_shingles", "component_id", "row", "text_hash", "component")


def _component_rows(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, similarity: int) -> DataFrame:
    """``doc_id, n_shingles, row, text_hash, component`` for every document."""
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).cast("binary").alias("text"), F.xxhash64(text_col).alias("text_hash"))
    levels = shingle_levels(docs, shingle_words)
    with arrow_batches(docs.sparkSession, TEXTS_PER_BATCH):
        rows = stage_table(prefixes(docs, levels, shingle_words, similarity), "prefixes")

    held = rows.where("n > 0")
    first = F.min(F.struct(F.col("row").alias("c"), "n", "group_id", "text_hash", "sketch")).alias("first")
    classes = stage_table(held.groupBy("set_id").agg(first).select("set_id", "first.*"), "classes")
    members = held.select("row", "set_id").join(classes.select("set_id", "c"), "set_id").select("row", "c")
    groups = classes.groupBy("group_id").agg(F.min("c").alias("g"), F.count("*").alias("classes"))
    grouped = stage_table(classes.join(groups, "group_id").select("c", "g", "n", "text_hash", "sketch", "classes"), "groups")
    linked = link_classes(docs, rows, grouped, shingle_words, similarity)

    found = members.join(linked.select("c", "comp"), "c")
    return stage_table(rows.join(found, "row", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), "row", "text_hash", F.coalesce("comp", "row").alias("component")),
        "near-duplicates")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the row with the smallest id stays.

    Texts without words stay. Of rows that repeat id and text, one stays.
    """
    found = _component_rows(docs, id_col, text_col, shingle_words, similarity)
    first = found.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    keys = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    kept = found.join(first, "row", "left_semi").select(*keys)
    dropped = stage_table(found.join(first, "row", "left_anti").select(*keys).distinct(), "dropped")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    out = docs.join(_sized(dropped), same, "left_anti")
    # Rows that repeat id and text can't be told apart by them: they are dropped together, and one comes back.
    repeated = dropped.join(kept.select(F.col("_id").alias("i"), F.col("_hash").alias("h")),
                            F.col("_id").eqNullSafe(F.col("i")) & (F.col("_hash") == F.col("h")), "left_semi")
    if not repeated.isEmpty():
        out = out.unionByName(docs.join(_sized(repeated), same, "left_semi").dropDuplicates([id_col, text_col]))
    return out


def link_classes(docs: DataFrame, rows: DataFrame, classes: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Add ``comp`` to the classes (``c, g, n, text_hash, sketch, classes``)."""
    leaders = classes.where("c = g").select(F.col("c").alias("row"))
    tokens = rows.join(_sized(leaders), "row", "left_semi").select(
        F.col("row").alias("g"), F.posexplode("prefix").alias("at", "token"))
    # A prefix holds a shingle once, so a second row is a second group.
    tokens = stage_table(tokens.withColumn("groups", F.count("*").over(Window.partitionBy("token"))).where("groups > 1"),
                         "group-prefixes")

    # Only classes with a partner in sight can link.
    met = tokens.groupBy("g").agg(F.sum(F.log2("groups")).alias("common"))
    length = F.expr(f"n - ceil({similarity} * n / 100) + 1")
    active = stage_table(classes.join(met, "g", "left").where("classes > 1 or common is not null").withColumn(
        "common", F.coalesce((16 * F.col("common") / length).cast("int"), F.lit(0))).withColumn("comp", F.col("c")),
        "active-classes")

    before = 0
    for turn in range(LEADER_ROUNDS + 1):
        units = stage_table(_units(active, similarity), "units")
        rows, count, pairs = _open_rows(tokens, units) if turn else _all_rows(tokens, active, units)
        if not count:
            break
        last = turn == LEADER_ROUNDS or (turn > 0 and (pairs <= PAIRS_PER_ROW * count or pairs > PAIRS_LEFT * before))
        before = pairs
        met = _cross_pairs(rows, similarity) if last else _leader_pairs(rows, units, turn, similarity)
        met = _expanded(met, active, similarity, heads_only=not last)
        active = _components(_linked(docs, stage_table(met, "pairs"), active, shingle_words, similarity), active)
        if last:
            break
    return classes.join(active.select("c", "comp"), "c", "left").withColumn("comp", F.coalesce("comp", "c"))


def _units(classes: DataFrame, similarity: int) -> DataFrame:
    """What is joined: ``unit, g, n, shared, common, comp, sketch``.

    A unit is a group (``unit`` = ``g``) or, to compare the classes of one group with each other,
    a class of a group that holds several (``unit`` below 0). The classes of one group have
    ``shared`` shingles of their prefixes in common. ``common`` tells how many other groups hold
    the shingles of the prefix, on average and on a logarithmic scale. A group whose classes are in several
    components counts as a component of its own, below 0, and has no sketch.
    """
    one, several = classes.where("classes = 1"), classes.where("classes > 1")
    plain = F.lit(1).cast("long").alias("shared")
    mixed = several.groupBy("g", "n", "common").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).select(
        F.col("g").alias("unit"), "g", "n", plain, "common", F.expr("if(low = high, low, -1 - g)").alias("comp"),
        F.lit(None).cast("array<long>").alias("sketch"))
    inner = several.select((-1 - F.col("c")).alias("unit"), "g", "n",
                           F.expr(f"n - ceil({similarity} * n / 100) + 1").alias("shared"), "common", "comp", "sketch")
    one = one.select(F.col("g").alias("unit"), "g", "n", plain, "common", "comp", "sketch")
    return one.unionByName(mixed).unionByName(inner)


def _unit_rows(tokens: DataFrame, units: DataFrame) -> DataFrame:
    """The units under each shingle of their prefixes."""
    # The classes of a group share its whole prefix; one row stands for it.
    inner = units.where("unit < 0").withColumn("at", F.lit(0)).withColumn("token", F.xxhash64("g", F.lit("group")))
    return tokens.select("g", "at", "token").join(units.where("unit >= 0"), "g").unionByName(inner).drop("g")


def _all_rows(tokens: DataFrame, classes: DataFrame, units: DataFrame) -> tuple[DataFrame, int, int]:
    """What ``_open_rows`` returns while every class is a component of its own.

    Each shingle is then shared by several components of one unit each, so their sizes needn't be counted.
    """
    held = tokens.select("groups").unionByName(classes.where("classes > 1").select(F.col("classes").alias("groups")))
    count = held.agg(F.count("*"), F.sum(F.col("groups") - 1)).first()
    return _unit_rows(tokens, units).withColumn("outside", F.lit(True)), count[0], count[1] or 0


def _open_rows(tokens: DataFrame, units: DataFrame) -> tuple[DataFrame, int, int]:
    """Prefix rows of the units under shingles that several components share.

    A row is ``outside`` if its component isn't the shingle's largest. Also returns the
    number of rows, and of pairs with a row outside.
    """
    rows = _unit_rows(tokens, units)
    sizes = rows.groupBy("token", "comp").agg(F.count("*").alias("k"))
    open_tokens = stage_table(sizes.groupBy("token").agg(
        F.max(F.struct("k", "comp")).alias("main"), F.sum("k").alias("all"), F.count("*").alias("comps"))
        .where("comps > 1").select("token", F.col("main.comp").alias("main"), "all", (F.col("all") - F.col("main.k")).alias("out")),
        "open-shingles")
    count = open_tokens.agg(F.sum("all"), F.sum(F.col("out") * F.col("all")), F.count("*")).first()
    rows = rows.join(_sized(open_tokens.select("token", "main"), count[2]), "token").withColumn("outside", F.col("comp") != F.col("main"))
    return rows, count[0] or 0, count[1] or 0


def _leader_pairs(rows: DataFrame, units: DataFrame, turn: int, similarity: int) -> DataFrame:
    """Each unit ``a`` with one unit ``b`` of another component: the leader that it shares most shingles with.

    The unit with the most common prefix leads a shingle, after the first turn one outside its largest component.
    """
    inside = ~F.col("outside") if turn else F.lit(False)
    lead = rows.groupBy("token").agg(F.min(F.struct(
        inside.alias("inside"), (-F.col("common")).alias("rank"), F.xxhash64("unit", F.lit(turn)).alias("h"),
        "unit", "comp", "n", "at")).alias("lead")).select(
        "token", *[F.col(f"lead.{x}").alias(f"l_{x}") for x in ("unit", "comp", "n", "at")])
    met = rows.join(lead, "token").where("comp <> l_comp").where(_may_link("n", "at", "l_n", "l_at", similarity))
    shared = met.groupBy("unit", "l_unit", "n", "l_n").agg(F.sum("shared").alias("k")).where(
        _share_enough("k", "n", "l_n", similarity))
    # At most one pair per prefix row is left here, so sketches join the pairs instead of travelling with every row.
    shared = shared.join(units.select("unit", "sketch"), "unit").join(
        units.select(F.col("unit").alias("l_unit"), F.col("sketch").alias("l_sketch")), "l_unit").where(
        _sketches_may_link("n", "sketch", "l_n", "l_sketch", similarity))
    return shared.groupBy("unit").agg(F.max(F.struct("k", "l_unit")).alias("best")).select(
        F.col("unit").alias("a"), F.col("best.l_unit").alias("b"))


def _cross_pairs(rows: DataFrame, similarity: int) -> DataFrame:
    """All pairs of units from different components that may link, by what their prefixes share."""
    # Units under one shingle have the same ``shared``. Both sides read it, so that Spark can shuffle the rows once for both.
    kept = ("unit", "comp", "n", "at", "sketch", "shared")
    outside = rows.where("outside").select("token", *[F.col(x).alias(f"o_{x}") for x in kept])
    # Each pair meets once under a shingle: two rows outside meet in the order of their units.
    met = rows.join(outside, "token").where("comp <> o_comp and (not outside or unit < o_unit)").where(
        _may_link("n", "at", "o_n", "o_at", similarity)).where(_sketches_may_link("n", "sketch", "o_n", "o_sketch", similarity))
    low, high = F.least("unit", "o_unit").alias("a"), F.greatest("unit", "o_unit").alias("b")
    return met.groupBy(low, high, F.least("n", "o_n").alias("n1"), F.greatest("n", "o_n").alias("n2")).agg(
        F.sum(F.least("shared", "o_shared")).alias("k")).where(_share_enough("k", "n1", "n2", similarity)).select("a", "b")


def _expanded(pairs: DataFrame, classes: DataFrame, similarity: int, heads_only: bool) -> DataFrame:
    """The pairs of classes ``a, b`` behind pairs of units, across components; ``heads_only`` takes one class of each ``b``."""
    kept = ["c", "n", "comp", "sketch"]
    members = classes.select(F.col("g").alias("unit"), *kept).unionByName(
        classes.where("classes > 1").select((-1 - F.col("c")).alias("unit"), *kept))
    others = members.where("unit < 0 or unit = c") if heads_only else members
    others = others.select(F.col("unit").alias("b"), *[F.col(x).alias(f"o_{x}") for x in kept])
    met = pairs.join(members.withColumnRenamed("unit", "a"), "a").join(others, "b").where("comp <> o_comp").where(
        _sketches_may_link("n", "sketch", "o_n", "o_sketch", similarity))
    return met.select(F.least("c", "o_c").alias("a"), F.greatest("c", "o_c").alias("b")).distinct()
