"""Narrow rows sent through a shuffle in blocks: one block per task, record batch and bucket.

A shuffle of billions of rows of two or three numbers spends most of its time and disk on
the rows' frames. Here the rows of one record batch that fall into the same bucket travel
as one row of packed columns; Spark deals out the blocks by ``bucket`` like any other rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bucket_count(partitions: int) -> int:
    """Two buckets per shuffle partition: enough to come out fairly even, few enough for long blocks."""
    return 2 * partitions


def pack(rows: dict[str, np.ndarray], keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of ``keys``, each column as the packed values of its rows."""
    bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    edges = np.append(starts, len(order))
    columns = {"bucket": pa.array(found.astype(np.int64))}
    for name, values in rows.items():
        offsets = pa.py_buffer((edges * values.itemsize).astype(np.int32))
        columns[name] = pa.Array.from_buffers(pa.binary(), len(found), [None, offsets, pa.py_buffer(values[order])])
    return pa.record_batch(columns)


def unpack(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> dict[str, np.ndarray]:
    """The rows of all blocks of one partition; an empty dict when it has none."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in types}
    for batch in batches:
        for name, kind in types.items():
            column = batch.column(name)
            if len(column):
                offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
                parts[name].append(np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy().view(kind))
    return {name: np.concatenate(values) for name, values in parts.items()} if all(parts.values()) else {}
