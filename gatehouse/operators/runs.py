"""Sorted rows as they reach a task, cut only between groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by ``keys``, as tables that never part rows with equal keys.

    Only the last group of a batch is held back until the next one comes, so groups should be small.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        other = np.zeros(rows.num_rows, bool)
        for key in keys:
            code = rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            other |= code != code[-1]
        ended = np.flatnonzero(other)
        cut = int(ended[-1]) + 1 if len(ended) else 0
        if cut:
            yield rows.slice(0, cut).combine_chunks()
        held = rows.slice(cut)
    if held is not None:
        yield held.combine_chunks()
