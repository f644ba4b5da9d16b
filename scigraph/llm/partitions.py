"""Helpers for tables of any shape: spare column names, small batches, and the groups of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def spare_name(columns: list[str], name: str) -> str:
    """``name``, lengthened until no column has it in upper or lower case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def use_small_batches(spark: SparkSession) -> None:
    """Pass rows to Python in batches of at most 4 MB, so that executors hold little besides their heap.

    This session setting stays; results don't depend on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Yield one dict of column arrays per run of equal ``keys``.

    The partition must be sorted by ``keys``, which are non-null integers.  Only
    the group being read is held in memory, also when it spans several batches.
    """
    held: list[dict[str, np.ndarray]] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = {n: batch.column(i).to_numpy(zero_copy_only=False)
                for i, n in enumerate(batch.schema.names)}
        changed = np.zeros(batch.num_rows - 1, dtype=bool)
        for k in keys:
            changed |= cols[k][1:] != cols[k][:-1]
        bounds = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            key = tuple(cols[k][lo] for k in keys)
            if held and key != last:
                yield _joined(held)
                held = []
            held.append({n: c[lo:hi] for n, c in cols.items()})
            last = key
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    return {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}
