"""Counts of hashed keys in a fixed number of counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 20
SLICES = 64


def hashed_counts(df: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each low ``BITS`` of the keys occur over all rows of ``df``.

    ``keys`` turns a partition's Arrow batches into arrays of unsigned 64-bit
    keys.  The result always has 2**BITS 16-bit counters (2 MB), whatever the
    input's size, so it may be broadcast: larger counts are all scaled down by
    the same power of two, which keeps their order.
    """
    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held, waiting = np.zeros(size, np.int64), [np.zeros(0, np.uint64)], 0
        for some in chain(keys(batches), [None]):
            if some is None or waiting > size:
                low = np.concatenate(held) & np.uint64(size - 1)
                totals += np.bincount(low.astype(np.int64), minlength=size)
                held, waiting = [], 0
            if some is not None:
                held.append(some)
                waiting += len(some)
        width = np.uint32 if totals.max() < 1 << 32 else np.int64
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()),
                               pa.array([x.astype(width).tobytes() for x in np.split(totals, SLICES)], pa.binary())],
                              names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                width = np.uint32 if len(counts) == 4 * size // SLICES else np.int64
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, width).astype(np.int64)
        yield pa.record_batch([pa.array(list(totals), pa.int32()),
                               pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["slice", "counts"])

    schema = "slice int, counts binary"
    rows = df.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    totals = np.zeros(size, np.int64)
    for row in rows:
        at = row["slice"] * (size // SLICES)
        totals[at:at + size // SLICES] = np.frombuffer(row["counts"], np.int64)
    shift = max(0, int(totals.max()).bit_length() - 16)
    return (totals >> shift).astype(np.uint16)
