"""Mixing text sources to target weights by temperature.

A source with share p of all tokens gets the weight p^t / sum(p^t). t = 1 keeps the
natural shares, t = 0 makes all sources equal. The exponent is found by bisection: it
meets a target entropy of the weights, or is the smallest one that reads no source
more often than a repetition limit allows. The weights then become a training order: each
source is cut into blocks, every epoch reads the blocks in a new random order, and the
last epoch stops when the source's token budget is spent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshift.llm.text import SPACE
from storeshift.session import stage_table

#: Exponents tried in one pass over the table of sources, and passes: 32^6 = 2^30 steps.
SECTIONS = 32
PASSES = 6

#: The block plan is sent to every task up to this many rows (about 50 bytes each).
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Temperature:
    """The exponent found and what it gives: token budget, entropy (nats), most repeated source."""

    exponent: float
    budget_tokens: float
    entropy: float
    max_epochs: float


def _evaluate(shares: DataFrame, exponents: list[float], total: float, budget: float | None) -> list[Temperature]:
    """Budget, entropy and largest repetition for each exponent, in one job."""
    tried = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("t"))
    power = F.pow("share", "t")
    rows = (tried.groupBy("t").agg(F.sum(power).alias("norm"), F.sum(power * F.log("share")).alias("logs"),
                                   F.max(power / F.col("share")).alias("most"),
                                   F.min(power / F.col("share")).alias("least"))
            .select("t", "norm", "most", "least",
                    (F.log("norm") - F.col("t") * F.col("logs") / F.col("norm")).alias("entropy")).collect())
    found = []
    for r in sorted(rows, key=lambda r: r["t"]):
        # Without a budget: the smallest one that reads every source at least once.
        tokens = budget if budget is not None else total * r["norm"] / r["least"]
        found.append(Temperature(r["t"], tokens, r["entropy"], tokens / total * r["most"] / r["norm"]))
    return found


def find_temperature(sources: DataFrame, max_epochs: float | None = None, target_entropy: float | None = None,
                     budget_tokens: float | None = None) -> Temperature:
    """Bisect the exponent in [0, 1] over a table with one row of ``tokens`` per source.

    Give one of ``max_epochs`` and ``target_entropy``. Entropy and repetition both fall
    as the exponent rises. The result is the smallest exponent that doesn't exceed the
    target, or 1 if even the natural shares exceed it.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")
    total = sources.agg(F.sum("tokens")).first()[0]
    shares = sources.select((F.col("tokens") / F.lit(float(total))).alias("share"))

    def meets(x: Temperature) -> bool:
        return x.max_epochs <= max_epochs + 1e-9 if max_epochs is not None else x.entropy <= target_entropy + 1e-9

    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / SECTIONS
        tried = _evaluate(shares, [low + i * step for i in range(SECTIONS)] + [high], total, budget_tokens)
        first = next((i for i, x in enumerate(tried) if meets(x)), len(tried) - 1)
        if first == 0:
            break
        low, high = tried[first - 1].exponent, tried[first].exponent
    return tried[first]


def mix_sources(docs: DataFrame, max_epochs: float | None = 4.0, target_entropy: float | None = None,
                budget_tokens: float | None = None, blocks: int = 256, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row for each time that the mixture reads a document.

    Returns ``doc`` (all input columns, as a struct), ``n_tokens``, ``epoch`` (from 0),
    ``weight`` (of the source) and ``position`` in [0, 1): sorted by it, every stretch of
    the mixture holds the sources at their target weights.

    Without ``budget_tokens`` the budget is the smallest that reads every document at
    least once. A source's budget is met to within one block, that is 1/``blocks`` of the
    source or one document, if that is larger. Tokens are words and one end mark for each
    document, so an empty or null text counts 1. Rows with a null source are a source of
    their own. Repeated rows are read like any others. An empty table gives an empty result.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(f"[^{SPACE[1:]}+"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("h"), (words + 1).cast("long").alias("n_tokens"))
    rows = rows.withColumn("block", F.pmod("h", F.lit(blocks)).cast("int"))
    sizes = stage_table(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "mixing")
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))

    if sources.isEmpty():
        plan, small = sizes.selectExpr("source", "block", "0 epoch", "0D weight", "0D start", "0D width"), True
    else:
        found = find_temperature(sources, max_epochs, target_entropy, budget_tokens)
        plan, small = block_plan(sizes, sources, found, seed)
    copies = rows.withColumnRenamed("source", "_source").withColumnRenamed("block", "_block").join(
        F.broadcast(plan) if small else plan,
        F.col("_source").eqNullSafe(F.col("source")) & (F.col("_block") == F.col("block")))
    # Within its block, a document takes a place that changes with the epoch.
    place = F.pmod(F.xxhash64("h", "epoch"), F.lit(1 << 30)) / float(1 << 30)
    return copies.select("doc", "n_tokens", "epoch", "weight",
                         (F.col("start") + place * F.col("width")).alias("position"))


def block_plan(sizes: DataFrame, sources: DataFrame, found: Temperature, seed: int) -> tuple[DataFrame, bool]:
    """When each block of each source is read: ``source, block, epoch, weight, start, width``.

    Also says whether the plan is small enough to be sent to every task.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    power = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(found.exponent))
    norm = sources.agg(F.sum(power)).first()[0]
    budgets = sources.select(F.col("source").alias("_source"), (power / norm).alias("weight"),
                             (power / norm * found.budget_tokens).alias("budget"), F.col("tokens").alias("held"))
    read = sizes.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        # 1e-6 of an epoch is rounding, not another epoch
        "epoch", F.explode(F.expr("sequence(0, greatest(0, cast(ceil(budget / held - 1e-6) as int) - 1))")))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    begins = F.col("epoch") * F.col("held") + F.sum("tokens").over(order) - F.col("tokens")
    plan = stage_table(
        read.withColumn("begins", begins).where(F.col("begins") < F.col("budget") * (1 - 1e-9))
        .select("source", "block", "epoch", "weight",
                (F.col("begins") / F.greatest("budget", F.col("begins") + F.col("tokens"))).alias("start"),
                (F.col("tokens") / F.greatest("budget", F.col("begins") + F.col("tokens"))).alias("width")), "mixing")
    return plan, plan.count() <= BROADCAST_ROWS
