"""Python helpers that run inside tasks on Arrow batches (pandas UDF bodies).

The module imports nothing from the package and is pickled by value, so executors
can run these helpers without the package being installed there.
"""

from __future__ import annotations

import sys
import unicodedata
import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Seed of the MinHash hash family; fixed so that signatures are comparable across runs.
MINHASH_SEED = 20240607


def nfkc_flags(names: pd.Series) -> pd.Series:
    """True where a text is already in Unicode NFKC form (null stays null)."""
    return names.map(lambda s: None if s is None else unicodedata.is_normalized("NFKC", s))


def hash_family(count: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``count`` hash functions and ``rows`` band mixers."""
    rng = np.random.default_rng(MINHASH_SEED)
    a = rng.integers(1, 2**62, size=count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**62, size=count, dtype=np.uint64)
    mix = rng.integers(1, 2**62, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return a, b, mix


def band_keys_of(values, bands: int, rows: int, family=None) -> list[int]:
    """Band keys of the MinHash signature of one set of 64-bit shingle hashes."""
    a, b, mix = family if family is not None else hash_family(bands * rows, rows)
    x = np.asarray(values, dtype=np.int64).view(np.uint64)
    mins = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(x), 4096):
            chunk = x[start:start + 4096]
            mins = np.minimum(mins, (a[:, None] * chunk[None, :] + b[:, None]).min(axis=1))
        keys = (mins.reshape(bands, rows) * mix[None, :]).sum(axis=1)
    return keys.view(np.int64).tolist()


def band_keys_series(sets: pd.Series, bands: int, rows: int, chunk: int = 65536) -> pd.Series:
    """Band keys of every set in a batch, hashing all the batch's values together.

    The values of consecutive sets are concatenated (at most about ``chunk`` per pass)
    and each set's minimum per hash function is taken with ``np.minimum.reduceat``
    over its slice, so the work is a few large array operations per batch.
    """
    a, b, mix = hash_family(bands * rows, rows)
    arrays = [np.asarray(v if v is not None else [], dtype=np.int64) for v in sets]
    out: list = [None] * len(arrays)
    start = 0
    while start < len(arrays):
        stop, total = start, 0
        while stop < len(arrays) and (stop == start or total + len(arrays[stop]) <= chunk):
            total += len(arrays[stop])
            stop += 1
        part = [arr for arr in arrays[start:stop] if len(arr)]
        if len(part) == 1 and len(part[0]) > chunk:
            # one very large set: hash it in column blocks to bound memory
            out[start] = band_keys_of(part[0], bands, rows, (a, b, mix))
        elif part:
            x = np.concatenate(part).view(np.uint64)
            offsets = np.cumsum([0] + [len(arr) for arr in part[:-1]])
            with np.errstate(over="ignore"):
                mins = np.minimum.reduceat(a[:, None] * x[None, :] + b[:, None], offsets, axis=1)
                keys = (mins.T.reshape(len(part), bands, rows) * mix[None, None, :]).sum(axis=2)
            it = iter(keys.view(np.int64).tolist())
            for i in range(start, stop):
                if len(arrays[i]):
                    out[i] = next(it)
        for i in range(start, stop):
            if out[i] is None:
                out[i] = []
        start = stop
    return pd.Series(out, index=sets.index)
