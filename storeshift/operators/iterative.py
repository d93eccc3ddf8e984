"""Iterative handle renumbering until every handle is unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeshift.operators.ranking import number_within

# Cut the lineage with a reliable checkpoint every this many rounds.
CHECKPOINT_EVERY = 2


def renumber_round(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """One round: in each handle held more than once, the k-th row (k >= 2) gets '-k'."""
    ranked = number_within(df, ["handle"], order, rank_col="_k", size_col="_n")
    changed = (F.col("_n") > 1) & (F.col("_k") > 1)
    return ranked.select(
        *[c for c in df.columns if c not in ("handle", "rounds")],
        F.when(changed, F.concat(F.col("handle"), F.lit("-"), F.col("_k").cast("string")))
         .otherwise(F.col("handle")).alias("handle"),
        (F.col("rounds") + F.when(changed, 1).otherwise(0)).cast("int").alias("rounds"),
    )


def has_duplicate_handles(df: DataFrame) -> bool:
    dup = df.groupBy("handle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return len(dup.limit(1).collect()) > 0


def renumber_until_unique(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Apply rounds until no handle is held twice; returns ``id, handle, rounds``.

    ``rows`` needs ``id``, ``handle`` and the ordering columns. Convergence is checked
    per round with an aggregate whose result is at most one row.
    """
    df = rows.withColumn("rounds", F.lit(0).cast("int"))
    done = 0
    while has_duplicate_handles(df):
        df = renumber_round(df, order)
        done += 1
        if done % CHECKPOINT_EVERY == 0:
            df = df.checkpoint(eager=True)
    return df.select("id", "handle", "rounds")
