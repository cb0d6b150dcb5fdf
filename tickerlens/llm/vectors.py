"""Summing fixed-size arrays that tasks compute over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
SCHEMA = "block int, numbers binary"


def blocks_of(total: np.ndarray) -> pa.RecordBatch:
    """An array cut into blocks, one row each; blocks of zeros are left out."""
    parts = np.pad(total.astype(float), (0, -len(total) % BLOCK)).reshape(-1, BLOCK)
    kept = np.flatnonzero(parts.any(1))
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array([parts[k].tobytes() for k in kept], pa.binary())], ["block", "numbers"])


def sum_of_blocks(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all arrays of ``size`` numbers whose blocks are ``rows``.

    The arrays meet in blocks, one at a time, so memory depends on ``size`` alone,
    which callers fix.
    """
    blocks = -(-size // BLOCK)

    def of_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[block] = total.get(block, 0) + np.frombuffer(numbers.as_buffer())
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([s.tobytes() for s in total.values()], pa.binary())],
                                             ["block", "numbers"])

    out = np.zeros((blocks, BLOCK))
    for r in rows.select("block", "numbers").repartition(blocks, "block").mapInArrow(of_block, SCHEMA).collect():
        out[r.block] = np.frombuffer(r.numbers)
    return out.ravel()[:size]


def summed(table: DataFrame, measure: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` numbers that ``measure`` gives for each batch of ``table``; each task adds up its own first."""
    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in measure(batch):
                total += part
        yield blocks_of(total)

    return sum_of_blocks(table.mapInArrow(of_task, SCHEMA), size)
