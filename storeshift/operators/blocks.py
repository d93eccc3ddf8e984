"""Compares all rows of two tables that share a group, block by block.

Where most pairs have something in common, a join on it would make a row of nearly every
pair. Here the rows of both sides are cut into blocks, each pair of blocks meets inside one
task, and only what the comparison returns leaves it. A task holds one block of either side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_blocks(left: DataFrame, left_key: str, left_size: Column, right: DataFrame, right_key: str,
                   right_size: Column, group: str, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                   result: str) -> DataFrame:
    """The rows that ``compare`` returns for each pair of blocks of a group, as columns ``result``.

    ``left_size`` and ``right_size`` are aggregates: the number of blocks (fractions count as
    one more) that a group's rows need. Rows are dealt to blocks by the hash of their key.
    """
    def count(size: Column) -> Column:
        return F.ceil(F.greatest(F.lit(1.0), size)).cast("int")
    cut = left.groupBy(group).agg(count(left_size).alias("left_blocks")).join(
        right.groupBy(group).agg(count(right_size).alias("right_blocks")), group)

    def one(key: str, n: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int").alias(n[:-1])

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(n[:-1])
    cell = [group, "left_block", "right_block"]
    a = left.join(cut, group).select(*left.columns, one(left_key, "left_blocks"), every("right_blocks"))
    b = right.join(cut, group).select(*right.columns, every("left_blocks"), one(right_key, "right_blocks"))
    # columns of their own, as both sides may come from the same table
    b = b.select(*[F.col(c).alias(c) for c in b.columns])

    def meet(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        # a block without a counterpart has nothing to compare
        return compare(x, y) if len(x) and len(y) else pd.DataFrame()
    return a.groupBy(*cell).cogroup(b.groupBy(*cell)).applyInPandas(meet, result)


def holders(lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values of the lists in order, the number of the list that holds each, and the order itself."""
    values = np.concatenate(lists.to_list()).astype(np.int64)
    order = np.argsort(values, kind="stable")
    return values[order], np.repeat(np.arange(len(lists)), lists.map(len))[order], order


def spans(values: np.ndarray, wanted: np.ndarray) -> list[slice]:
    """Where each of the ``wanted`` values stands in the ordered ``values``."""
    return [slice(a, b) for a, b in zip(np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right"))]


def picked(column: np.ndarray, parts: list[slice]) -> np.ndarray:
    return np.concatenate([column[:0], *[column[p] for p in parts]])
