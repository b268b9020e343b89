"""Comparison inside groups without one task ever holding a whole group.

Rows that share a key are compared with each other. A key with many rows is cut
into chunks, and each pair of chunks becomes a block of its own, so a block has a
bounded number of rows and a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chunk_of(identity: Column, chunks: Column) -> Column:
    return F.pmod(F.xxhash64(identity), chunks).cast("int")


def sorted_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with each block in one partition, its rows side by side."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_blocks(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables that hold whole blocks only, from sorted batches that may cut them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        starts = block_starts(table, *keys)
        cut = int(starts[-1]) if len(starts) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def block_starts(table: pa.Table, *keys: str) -> np.ndarray:
    """Row numbers at which a new block begins."""
    if not table.num_rows:
        return np.empty(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = table.column(key).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)
