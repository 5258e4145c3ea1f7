"""Cutting a table of any size into ordered segments of about equal length.

Rows are ordered by two whole numbers, ``a`` and then ``b``. Each task sorts its own run of
them. Every n-th row of a run is a sample, with one n for all runs, so there are about
``PER_SEGMENT`` samples for each segment, however large the table is. Evenly spaced samples
are the cuts: segment i holds the rows from cut i (the first being 1) up to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PER_SEGMENT = 16


def regular_cuts(keys: DataFrame, segments: int) -> np.ndarray:
    """At most ``segments`` - 1 different rows of ``keys`` (a long, b long), ascending, that part it evenly."""
    step = max(1, keys.count() // (segments * PER_SEGMENT))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs start counting at different rows, as many of them may be shorter than a step.
        at = TaskContext.get().partitionId() * 40503 % step
        for batch in batches:
            yield batch.take(pa.array(np.arange(at, batch.num_rows, step)))
            at = (at - batch.num_rows) % step if at < batch.num_rows else at - batch.num_rows

    samples = keys.sortWithinPartitions("a", "b").mapInArrow(pick, "a long, b long").collect()
    samples = np.array(sorted((r["a"], r["b"]) for r in samples), np.int64).reshape(-1, 2)
    return np.unique(samples[[len(samples) * i // segments for i in range(1, segments)] if len(samples) else []], axis=0)


def segment_of(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The segment of each row: how many cuts are not after it."""
    row = np.repeat([0, 1], [len(cuts), len(a)])
    order = np.lexsort((row, np.concatenate([cuts[:, 1], b]), np.concatenate([cuts[:, 0], a])))
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(1 - row[order])
    return out[len(cuts):]
