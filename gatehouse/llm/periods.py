"""Stretches of text that repeat the same words over and over, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.rolling import FACTOR, Rolling
from gatehouse.llm.store import stored

#: Words that are solved together; a longer document is taken alone.
CHUNK_WORDS = 1 << 19
#: A run has at least this many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def tile_fragments(codes: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Period, start and end of periodic stretches with a period from 2**octave up to twice that.

    ``codes`` has one uint64 for each word. It is cut into tiles, one around every multiple of
    2**octave, reaching 8 times as many words back and 17 times as many ahead. Each tile is
    solved on its own: for every period, by the longest match between the words at the tile's
    boundary and those one period later, both ahead and back. A tile sees at least four periods
    of every run that its boundary is in. It reports a run if it holds the run's first
    boundary, and every eighth tile reports it in any case. So a run that is longer than a tile
    comes out as fragments, each overlapping the next by a period or more.
    """
    size = 1 << octave
    hashes = Rolling(codes)
    own = hashes.every(size)
    tiles = (len(own) - 1) // size
    if tiles < 1:
        return (np.empty(0, np.int64),) * 3
    # Each place is one period of the octave behind exactly one boundary.
    ahead = own[size:size + tiles * size]
    starts = np.repeat(own[:tiles * size:size], size)[:len(ahead)]
    later = np.flatnonzero(ahead == starts) + size
    boundary = (later // size - 1) * size
    right, left = np.full(len(later), size), np.zeros(len(later), np.int64)
    step = 8 * size
    while step:
        fits = later + right + step <= len(codes)
        a, b = np.where(fits, boundary + right, 0), np.where(fits, later + right, 0)
        width = min(step, len(codes))  # a wider step fits nowhere
        right += step * (fits & (hashes.at(a, width) == hashes.at(b, width)))
        step //= 2
        fits = (boundary - left - step >= 0) & (step > 0)
        a, b = np.where(fits, boundary - left - step, 0), np.where(fits, later - left - step, 0)
        width = min(step, len(codes))
        left += step * (fits & (hashes.at(a, width) == hashes.at(b, width)))
    period, start, end = later - boundary, boundary - left, later + right
    run = (end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)) & ((left < size) | (boundary % (8 * size) == 0))
    boundary, period, start, end = boundary[run], period[run], start[run], end[run]
    smallest = np.ones(len(period), bool)
    for q in np.unique(period).tolist():
        mine = np.flatnonzero(period == q)
        for p in prime_factors(q):
            smallest[mine] &= hashes.at(boundary[mine], q) != hashes.at(boundary[mine] + q // p, q)
    return period[smallest], start[smallest], end[smallest]


def fragments(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document number, period, start and end of the fragments of every octave that fits."""
    sizes = np.array([len(words) for words in documents])
    # A mark of its own ends each document, so no match crosses it.
    marks = (np.arange(1, len(documents) + 1).astype(np.uint64) * np.uint64(FACTOR)) ^ np.uint64(0xD1B54A32D192ED03)
    codes = np.concatenate([part for words, mark in zip(documents, marks, strict=True)
                            for part in (np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), [mark])])
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(FACTOR)
    first = np.cumsum(sizes + 1) - sizes - 1
    found, octave = [], 0
    while LEAST_PERIODS << octave <= sizes.max():
        found.append(tile_fragments(codes, octave))
        octave += 1
    period, start, end = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
    number = np.searchsorted(first, start, "right") - 1
    return number, period, start - first[number], end - first[number]


def without_repeats(words: list[bytes], runs: list[dict]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    gone = change.cumsum()[:-1] > 0
    return b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its ``runs`` and the ``kept`` words joined by spaces.

    Words stand between ASCII white space. A run is a longest stretch in which words ``period``
    apart are equal, for the smallest such period, and which has at least four periods and
    six words. ``runs`` lists start, length and period, in words, by start and period. Of each
    run the first period is kept; a word that any run drops is dropped.

    Documents are cut into overlapping tiles for each octave of periods, and each tile is solved
    without the others. The fragments are shuffled by document and period, and stitched where
    they overlap by a period. Only documents with runs are shuffled. Words are compared by
    64-bit hashes.

    A null text has no words. Null and repeated doc_ids are values like any other. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list[bytes]] = []
            begin = count = 0
            for i, body in enumerate(batch.column("text")):
                held.append(body.as_py().split())
                count += len(held[-1])
                if count >= CHUNK_WORDS or i + 1 == batch.num_rows:
                    number, *found = fragments(held)
                    order = np.argsort(number, kind="stable")
                    offsets = np.searchsorted(number[order], np.arange(len(held) + 1)).astype(np.int32)
                    values = pa.StructArray.from_arrays([pa.array(c[order]) for c in found], ["period", "start", "end"])
                    yield pa.record_batch([batch.column("doc_id").slice(begin, len(held)), pa.array([b" ".join(words) for words in held], pa.binary()),
                                           pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "words", "found"])
                    held, begin, count = [], i + 1, 0

    solved = rows.mapInArrow(solve, "doc_id long, words binary, found array<struct<period: long, start: long, end: long>>")
    periodic = stored(solved.where(F.size("found") > 0).withColumn("row", F.monotonically_increasing_id()), "periodic-documents")
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") + F.col("period") > reach, F.lit(True)).cast("int")
    runs = (periodic.select("row", F.inline("found")).withColumn("apart", apart)
            .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "end"))).alias("runs")))
    listed = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), (r["end"] - r["start"]).alias("length"), r["period"].alias("period")))

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [without_repeats(body.as_py().split(b" "), found) for body, found in
                    zip(batch.column("words"), batch.column("runs").to_pylist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.binary())], ["doc_id", "runs", "kept"])

    run = "array<struct<start: long, length: long, period: long>>"
    collapsed = (periodic.select("row", "doc_id", "words").join(runs, "row").select("doc_id", "words", listed.alias("runs"))
                 .mapInArrow(collapse, f"doc_id long, runs {run}, kept binary"))
    return solved.where(F.size("found") == 0).select("doc_id", F.array().cast(run).alias("runs"), F.col("words").alias("kept")).unionByName(collapsed)
