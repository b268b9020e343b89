"""Source paging and sink batching.

The paged source returns each window's events door chunk by door chunk,
newest first, 50 to a page, with the chunks' pages laid end to end on one
counter. The sink takes batches of whole pages, at most 100 records each.

Events are ordered within one window and door chunk, which holds what at most ten doors
record in half an hour. The chunks of a window are laid end to end by their row counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import ATTENDANCE_EVENT_TYPE, BATCH_SIZE, PAGE_SIZE
from gatehouse.functions.times import window_floor
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.operators.lookups import door_chunks
from gatehouse.operators.runs import whole_runs
from gatehouse.session import landed_table

_BEFORE = Window.unboundedPreceding


def numbered_events(valid: DataFrame, doors: DataFrame, event_type: int = ATTENDANCE_EVENT_TYPE,
                    page_size: int = PAGE_SIZE, out: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Eligible swipes with ``window_start``, ``chunk_no``, ``page_no`` and ``seq``, and their columns ``extra``.

    Within (window, chunk) the order is event_ts descending, then eventId;
    ``seq`` numbers the window's events by chunk, then that order. The events are read
    twice; with ``out``, a new folder, they are stored there first.
    """
    chunks = bounded_broadcast(door_chunks(doors).select(F.col("door_id").alias("_d"), "chunk_no"))
    ev = (valid.where(F.col("eventType") == event_type)
          .join(chunks, F.col("door_code") == F.col("_d"))
          .select("eventId", "event_ts", "chunk_no", window_floor(F.col("event_ts")).alias("window_start"), *extra))
    if out:
        ev = landed_table(ev, out)
    keys = ["window_start", "chunk_no"]
    per_chunk = ev.groupBy(*keys).agg(F.count("*").alias("_rows")).withColumn("_pages", F.ceil(F.col("_rows") / page_size))
    by_chunk = Window.partitionBy("window_start").orderBy("chunk_no").rowsBetween(_BEFORE, -1)
    before = per_chunk.select(*keys, *[F.coalesce(F.sum(c).over(by_chunk), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_pages")])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("event_ts"), "eventId"))
    return ev.withColumn("_place", place).join(before, keys).select(
        "eventId", "window_start", "chunk_no", "event_ts",
        (F.ceil(F.col("_place") / page_size) + F.col("_pages_before")).cast("int").alias("page_no"),
        (F.col("_rows_before") + F.col("_place")).cast("int").alias("seq"), *extra)


# Windows go through pandas as epoch microseconds, which no session time zone shifts.
BATCH_SCHEMA = T.StructType([
    T.StructField("window_us", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("pages", T.ArrayType(T.IntegerType())),
    T.StructField("records", T.IntegerType()),
])


def pack_pages(page_no, survivors, batch_size: int = BATCH_SIZE):
    """Greedy page-aligned packing of one window's pages, in page order.

    Closes a non-empty batch before a page that would overflow it and as soon
    as it holds ``batch_size``; pages with no survivors still join the open
    batch; an empty last batch is dropped. Returns ``[(pages, records), ...]``.
    """
    batches, pages, n = [], [], 0
    for p, s in zip(page_no, survivors):
        if n > 0 and n + s > batch_size:
            batches.append((pages, n))
            pages, n = [], 0
        pages.append(int(p))
        n += int(s)
        if n >= batch_size:
            batches.append((pages, n))
            pages, n = [], 0
    if n > 0:
        batches.append((pages, n))
    return batches


def page_batches(page_survivors: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batches per window from ``(window_start, page_no, survivors)`` rows.

    The packing is a sequential walk over a window's pages, so it runs per
    window in a grouped pandas function (one row per page goes in, one row per
    batch comes out).
    """
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("page_no")
        out = pack_pages(pdf.page_no.tolist(), pdf.survivors.tolist(), batch_size)
        return pd.DataFrame({"window_us": [pdf.window_us.iloc[0]] * len(out),
                             "batch_no": list(range(1, len(out) + 1)),
                             "pages": [b[0] for b in out],
                             "records": [b[1] for b in out]})

    return (page_survivors.select(F.unix_micros("window_start").alias("window_us"), "page_no", "survivors")
            .groupBy("window_us").applyInPandas(pack, BATCH_SCHEMA)
            .select(F.timestamp_micros("window_us").alias("window_start"), "batch_no", "pages", "records"))


def page_survivors(numbered: DataFrame, kept: DataFrame) -> DataFrame:
    """Per (window, page): how many of its events ``kept`` holds (zero allowed)."""
    k = kept.select("eventId").withColumn("_k", F.lit(1))
    return (numbered.join(k, "eventId", "left")
            .groupBy("window_start", "page_no")
            .agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("int").alias("survivors")))


class Packer:
    """Packs pages as ``pack_pages`` does, for windows whose pages come one after the other."""

    def __init__(self, batch_size: int) -> None:
        self.batch_size, self.window, self.batch, self.records = batch_size, None, 1, 0

    def add(self, window: int, survivors: int) -> tuple[int, int]:
        """The number of the batch that the next page of ``window`` joins, and the records that are in it before."""
        if window != self.window:
            self.window, self.batch, self.records = window, 1, 0
        if self.records and self.records + survivors > self.batch_size:
            self.batch, self.records = self.batch + 1, 0
        place = self.batch, self.records
        self.records += survivors
        if self.records >= self.batch_size:
            self.batch, self.records = self.batch + 1, 0
        return place


def in_batches(kept: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``kept`` records, with ``window_start``, ``page_no`` and ``seq``, plus their ``batch_no`` and ``position`` in it.

    Pages without records change no batch, so the records alone tell how a window is packed. They
    are read in order, and only those of one page are held until the next page begins.
    """
    ordered = (kept.withColumn("_w", F.unix_micros("window_start")).repartition("window_start")
               .sortWithinPartitions("window_start", "seq"))
    schema = T.StructType([*kept.schema, T.StructField("batch_no", T.IntegerType()), T.StructField("position", T.IntegerType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(batch_size)
        for rows in whole_runs(batches, ["_w", "page_no"]):
            window, page = rows["_w"].to_numpy(), rows["page_no"].to_numpy()
            start = np.flatnonzero(np.r_[True, (np.diff(window) != 0) | (np.diff(page) != 0)])
            size = np.diff(np.append(start, len(page)))
            place = np.array([packer.add(w, n) for w, n in zip(window[start].tolist(), size.tolist(), strict=True)])
            position = np.arange(len(page)) + np.repeat(place[:, 1] - start, size) + 1
            rows = rows.drop_columns(["_w"]).append_column("batch_no", pa.array(np.repeat(place[:, 0], size), pa.int32()))
            yield from rows.append_column("position", pa.array(position, pa.int32())).to_batches()

    return ordered.mapInArrow(pack, schema)
