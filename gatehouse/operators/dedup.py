"""Repeat-swipe suppression (min-gap dedup) and blank-employee dedup.

Within a scope (a 30-minute window, or an explicit range) swipes of one
employee are scanned by log time, newest first by default, ties by eventId.
A swipe is kept when no kept swipe before it lies less than ``gap`` seconds
away; exactly ``gap`` is kept. Among swipes with a blank employee only the
first per log time is kept.

The rule is a recurrence on the last kept time, not a window function. Rows are
shuffled by scope and employee and sorted in scan order; one pass over the sorted
rows then marks those that are kept. It takes them as Arrow batches, remembers only
the last kept time between two of them, and steps from kept swipe to kept swipe in
all groups of a batch at once.

For a range scope the seconds are cut into pieces at gaps of ``gap`` or more, which
always start a kept swipe in either scan direction. Pieces are found from per-bucket
minima and maxima (buckets ``gap`` seconds wide), so no step orders a whole employee's
history in one task. Only the first swipe of a second can be kept, so the others are
dropped before, partly on the map side, which collapses hot cards early.

A card that is swiped all day for months makes one piece as long as the range.
Such a piece is cut into days. What a day does to the swipes after it depends
only on how long they have to wait for the last kept one, so each day is solved
for every wait at once, the days' results are chained, and then every day is
marked on its own.

Rows that have to be read in another order than that of their times are folded one
group at a time, as an ``aggregate`` whose state is the last kept time and the kept entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import MIN_GAP_SECONDS

ORDERS = ("desc", "asc")

# A piece that lasts longer than this is solved in parts of this length.
PART_SECONDS = 86_400


def first_per_second(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with the smallest eventId per ``keys`` + ``sec``."""
    w = Window.partitionBy(*keys, "sec").orderBy("eventId")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fold_min_gap(entries: Column, gap: int) -> Column:
    """Kept entries of an array already sorted in scan order.

    Each entry is a struct with a ``sec`` field; an entry is kept when it is
    the first or at least ``gap`` seconds from the last kept one.
    """
    init = F.struct(F.lit(None).cast("long").alias("last"),
                    F.filter(entries, lambda x: F.lit(False)).alias("kept"))

    def merge(acc: Column, x: Column) -> Column:
        take = acc["last"].isNull() | (F.abs(acc["last"] - x["sec"]) >= gap)
        return F.when(take, F.struct(x["sec"].alias("last"),
                                     F.concat(acc["kept"], F.array(x)).alias("kept"))).otherwise(acc)

    return F.aggregate(entries, init, merge, lambda acc: acc["kept"])


def _pieces(cands: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add ``_piece``, runs of seconds whose consecutive gaps are under ``gap``, and ``_span``, how long it lasts."""
    b = cands.withColumn("_b", F.floor(F.col("sec") / gap))
    buckets = b.groupBy(*keys, "_b").agg(F.min("sec").alias("_lo"), F.max("sec").alias("_hi"))
    w = Window.partitionBy(*keys).orderBy("_b")
    starts = F.lag("_hi").over(w).isNull() | (F.col("_lo") - F.lag("_hi").over(w) >= gap)
    whole = Window.partitionBy(*keys, "_piece")
    buckets = (buckets.withColumn("_start", F.when(starts, 1).otherwise(0))
               .withColumn("_piece", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_span", F.max("_hi").over(whole) - F.min("_lo").over(whole))
               .select(*keys, "_b", "_piece", "_span"))
    return b.join(buckets, [*keys, "_b"]).drop("_b")


def waits_after(at: np.ndarray, begin: int, length: int, gap: int) -> np.ndarray:
    """For each wait at the start of a part, the wait that is left at its end.

    ``at`` holds the part's times in ascending order, all from ``begin`` up to ``length`` later.
    With a wait of ``w`` seconds, nothing before ``begin + w`` is kept.
    """
    free = begin + np.arange(gap)
    moving = np.arange(gap)
    while len(moving):
        next_kept = np.searchsorted(at, free[moving])
        found = next_kept < len(at)
        moving = moving[found]
        free[moving] = at[next_kept[found]] + gap
    return np.maximum(free - begin - length, 0)


def kept_times(at: np.ndarray, free: int, gap: int) -> list[int]:
    """Places of the kept times in ``at``, ascending, when nothing before ``free`` is kept."""
    kept = []
    i = int(np.searchsorted(at, free))
    while i < len(at):
        kept.append(i)
        i = int(np.searchsorted(at, at[i] + gap))
    return kept


def _keep_long(cands: DataFrame, keys: Sequence[str], gap: int, order: str) -> DataFrame:
    """Kept rows of pieces of any length, in parts of ``PART_SECONDS``; ``cands`` hold one row per second."""
    length = max(PART_SECONDS, gap)
    columns = cands.columns
    at = -F.col("sec") if order == "desc" else F.col("sec")
    rows = cands.withColumn("_at", at).withColumn("_part", F.floor(F.col("_at") / length))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        part = int(pdf["_part"].iloc[0])
        waits = waits_after(np.sort(pdf["_at"].to_numpy()), part * length, length, gap)
        return pdf[[*keys, "_part"]].head(1).assign(_waits=[waits])

    types = dict(rows.dtypes)
    named = ", ".join(f"`{c}` {types[c]}" for c in [*keys, "_part"])
    solved = rows.select(*keys, "_part", "_at").groupBy(*keys, "_part").applyInPandas(solve, f"{named}, _waits array<bigint>")
    # Only the first part starts without a wait; every other one takes over what the one before leaves.
    start = F.struct(F.lit(0).cast("long").alias("wait"), F.array().cast("array<struct<_part: bigint, _wait: bigint>>").alias("parts"))
    chained = F.aggregate("_parts", start, lambda a, p: F.struct(
        F.get(p["_waits"], a["wait"].cast("int")).alias("wait"),
        F.concat(a["parts"], F.array(F.struct(p["_part"].alias("_part"), a["wait"].alias("_wait")))).alias("parts")))
    waits = (solved.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_part", "_waits"))).alias("_parts"))
             .select(*keys, F.inline(chained["parts"])))

    def mark(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_at")
        free = int(pdf["_part"].iloc[0]) * length + int(pdf["_wait"].iloc[0])
        return pdf.iloc[kept_times(pdf["_at"].to_numpy(), free, gap)][columns]

    return rows.join(waits, [*keys, "_part"]).groupBy(*keys, "_part").applyInPandas(mark, cands.schema)


def marked_kept(group: np.ndarray, at: np.ndarray, free: int | None, gap: int) -> np.ndarray:
    """Which rows are kept, when rows are sorted by ``group`` (numbered from 0) and ``at``.

    Nothing of the first group is kept before ``free``, if that is given.
    """
    span = int(at.max()) - int(at.min()) + gap + 1
    line = group * span + (at - at.min())
    place = np.flatnonzero(np.diff(group, prepend=-1))
    if free is not None:
        own = at[:np.searchsorted(group, 1)]
        first = np.searchsorted(own, free)
        place = np.append(place[1:], first) if first < len(own) else place[1:]
    kept = np.zeros(len(at), bool)
    while len(place):
        kept[place] = True
        after = np.searchsorted(line, line[place] + gap)
        place, after = place[after < len(at)], after[after < len(at)]
        place = after[group[after] == group[place]]
    return kept


class Scan:
    """Finds the kept rows of batches sorted by ``keys`` and ``_at``, and remembers the last kept time between two of them."""

    def __init__(self, keys: Sequence[str], gap: int) -> None:
        self.keys, self.gap, self.last_key, self.last_kept = keys, gap, None, 0

    def kept(self, batch: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(batch.num_rows, bool)
        if not batch.num_rows:
            return new
        for c in self.keys:
            new |= np.diff(batch.column(c).dictionary_encode("encode").indices.to_numpy(), prepend=0) != 0
        group, times = np.cumsum(new), batch.column("_at").to_numpy()
        ends = [tuple(batch.column(c)[i].as_py() for c in self.keys) for i in (0, batch.num_rows - 1)]
        kept = marked_kept(group, times, self.last_kept + self.gap if ends[0] == self.last_key else None, self.gap)
        in_last = np.flatnonzero(kept & (group == group[-1]))
        if len(in_last):
            self.last_kept = int(times[in_last[-1]])
        self.last_key = ends[1]
        return kept


def _sorted_for_scan(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    at = -F.col("sec") if order == "desc" else F.col("sec")
    return rows.withColumn("_at", at).repartition(*keys).sortWithinPartitions(*keys, "_at", "eventId")


def _keep_sorted(rows: DataFrame, keys: Sequence[str], gap: int, order: str) -> DataFrame:
    """Kept rows of every group of ``keys``, found in one pass over sorted rows."""
    columns = rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scan(keys, gap)
        for batch in batches:
            yield batch.filter(pa.array(scan.kept(batch))).select(columns)

    return _sorted_for_scan(rows, keys, order).mapInArrow(keep, rows.schema)


def min_gap_keep(cands: DataFrame, scope: Sequence[str], gap: int = MIN_GAP_SECONDS,
                 order: str = "desc", split_pieces: bool = False) -> DataFrame:
    """Kept rows of non-blank employees; with ``split_pieces``, ``cands`` hold one row per second.

    ``cands`` carries ``scope`` columns, ``employee_no``, ``sec`` (wall-clock
    seconds), ``eventId`` and any payload columns, which are returned as they
    are for the kept rows.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}")
    if gap < 1:
        raise ValueError("gap must be at least one second")
    keys = [*scope, "employee_no"]
    if not split_pieces:
        return _keep_sorted(cands, keys, gap, order)
    columns = cands.columns
    cands = _pieces(cands, keys, gap)
    keys = [*keys, "_piece"]
    long = _keep_long(cands.where(F.col("_span") >= PART_SECONDS).drop("_span"), keys, gap, order)
    short = _keep_sorted(cands.where(F.col("_span") < PART_SECONDS).drop("_span"), keys, gap, order)
    return short.select(*columns).unionByName(long.select(*columns))


def keep_in_order(rows: DataFrame, scope: Sequence[str], order: Sequence[str], gap: int = MIN_GAP_SECONDS) -> DataFrame:
    """Rows that both rules keep when each scope is read by ``order``, whatever the times do.

    A named employee's row is dropped when less than ``gap`` seconds from that employee's last
    kept one, before or after it; a blank employee's when a blank one of the same second was
    kept. Times may jump back, so repeats of a second are not cut beforehand: a group holds the
    rows of one employee and scope, so the scope must be bounded.
    """
    keys = [*scope, "employee_no", "_lane"]
    lane = F.when(F.col("employee_no") == "", F.col("sec"))
    rest = [c for c in rows.columns if c not in keys and c not in order]
    grouped = rows.withColumn("_lane", lane).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*order, *rest))).alias("_rows"))
    return grouped.select(*scope, "employee_no", F.inline(fold_min_gap(F.col("_rows"), gap))).select(*rows.columns)


def _lane() -> Column:
    """Blank employees are grouped by second as well; named ones share lane 0, and their keys differ from ''."""
    return F.when(F.col("employee_no") == "", F.col("sec")).otherwise(F.lit(0).cast("long"))


def with_keeper(rows: DataFrame, kept: DataFrame, scope: Sequence[str], gap: int = MIN_GAP_SECONDS) -> DataFrame:
    """Add ``keeper``: the kept row, as ``eventId`` and ``status``, for which newest-first dedup kept or dropped a row.

    A kept row is its own keeper. ``kept`` holds the rows dedup kept, which are few for each
    employee of a bounded scope. Of these only one is less than ``gap`` seconds newer than a
    dropped row, since kept rows are at least that far apart. Both sides carry ``scope``,
    ``employee_no``, ``sec`` and ``eventId``.
    """
    keys = [*scope, "employee_no", "_lane"]
    keepers = kept.withColumn("_lane", _lane()).groupBy(*keys).agg(F.collect_list(F.struct("sec", "eventId", "status")).alias("_kept"))
    near = F.filter("_kept", lambda k: (k["sec"] >= F.col("sec")) & (k["sec"] - F.col("sec") < gap))
    return (rows.withColumn("_lane", _lane()).join(keepers, keys, "left")
            .withColumn("keeper", F.get(near, F.lit(0))).drop("_lane", "_kept"))


def dedup_swipes(rows: DataFrame, scope: Sequence[str], gap: int = MIN_GAP_SECONDS,
                 order: str = "desc", split_pieces: bool = False) -> DataFrame:
    """Kept rows of both rules: min-gap for employees, one per second for blanks.

    Both rules run in one pass. Blanks are grouped by second as well, where only
    the first is kept, and never form one hot group, while each named employee's
    group is the scope. A single pass also keeps the whole upstream plan from
    being computed once per rule.
    """
    cands = first_per_second(rows, [*scope, "employee_no"]) if split_pieces else rows
    kept = min_gap_keep(cands.withColumn("_lane", _lane()), [*scope, "_lane"], gap, order, split_pieces)
    return kept.drop("_lane")


def changed_by_late(rows: DataFrame, scope: Sequence[str], gap: int = MIN_GAP_SECONDS, order: str = "desc") -> DataFrame:
    """Rows that ``dedup_swipes`` keeps only with the ``late`` rows, or only without them.

    ``added`` tells the first from the second. One pass over the sorted rows follows both results.
    """
    keys = [*scope, "_lane", "employee_no"]
    columns = [c for c in rows.columns if c != "late"]
    schema = T.StructType([*(rows.schema[c] for c in columns), T.StructField("added", T.BooleanType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full, closing = Scan(keys, gap), Scan(keys, gap)
        for batch in batches:
            on_time = ~batch.column("late").to_numpy(zero_copy_only=False)
            with_late, without = full.kept(batch), np.zeros(batch.num_rows, bool)
            without[on_time] = closing.kept(batch.filter(pa.array(on_time)))
            changed = with_late != without
            found = batch.filter(pa.array(changed)).select(columns)
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(with_late[changed])], names=schema.names)

    marked = rows.withColumn("_lane", _lane()).withColumn("late", F.coalesce("late", F.lit(True)))
    return _sorted_for_scan(marked, keys, order).mapInArrow(compare, schema)


def flag_kept(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` plus ``kept``: whether each eventId is among ``kept``."""
    k = kept.select("eventId").withColumn("kept", F.lit(True))
    return rows.join(k, "eventId", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
