"""Fetching every page of every window from the paged event source, and landing the responses.

The source answers one page at a time, for a half-hour window and up to ten doors. The first
page says how many events there are, so all first pages are fetched first, and then all others:
two steps over any number of windows, each spread over the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE, PAGE_SIZE
from gatehouse.functions.times import iso_text, window_floor
from gatehouse.operators.lookups import door_chunks
from gatehouse.session import landed_table
from gatehouse.sources.pages import EVENT_FIELDS, page_bodies

REQUEST = ["window_start", "chunk_no", "page_no", "doors"]

# Takes a table of requests and returns it with ``body``, the JSON text of each response, and
# ``error``, which says why there is no body.
Fetch = Callable[[DataFrame], DataFrame]


def by_calling(ask: Callable[[str, list[str], int], str]) -> Fetch:
    """A fetch that calls ``ask(window start as ISO text, doors, page number)`` for each request.

    ``ask`` runs on the executors, with as many requests at a time as there are tasks. What it
    raises becomes the request's ``error``.
    """
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start, doors, page in zip(batch["start"], batch["doors"], batch["page_no"], strict=True):
                try:
                    found.append((ask(start, list(doors), int(page)), None))
                except Exception as e:  # any failure of the source is reported, and the other pages go on
                    found.append((None, f"{type(e).__name__}: {e}"))
            yield batch[["start", "chunk_no", "page_no"]].assign(body=[f[0] for f in found], error=[f[1] for f in found])

    def fetch(requests: DataFrame) -> DataFrame:
        asked = requests.withColumn("start", iso_text(F.col("window_start")))
        answers = asked.select("start", "chunk_no", "page_no", "doors").mapInPandas(
            answer, "start string, chunk_no int, page_no int, body string, error string")
        return asked.join(answers, ["start", "chunk_no", "page_no"]).drop("start")
    return fetch


def from_swipes(valid: DataFrame, doors: DataFrame, event_type: int = ATTENDANCE_EVENT_TYPE, page_size: int = PAGE_SIZE) -> Fetch:
    """A fetch that answers from stored swipes as the source would: newest first, ``page_size`` to a page."""
    chunks = door_chunks(doors).select(F.col("door_id").alias("door_code"), "chunk_no")
    chunk = Window.partitionBy("window_start", "chunk_no")
    place = F.row_number().over(chunk.orderBy(F.desc("event_ts"), "eventId"))
    event = F.struct(F.col("place"), F.struct(*EVENT_FIELDS).alias("event"))
    pages = (valid.where(F.col("eventType") == event_type).join(chunks, "door_code")
             .withColumn("window_start", window_floor(F.col("event_ts")))
             .withColumn("place", place).withColumn("total", F.count("*").over(chunk))
             .groupBy("window_start", "chunk_no", F.ceil(F.col("place") / page_size).cast("int").alias("page_no"))
             .agg(F.first("total").alias("total"), F.sort_array(F.collect_list(event)).alias("events")))
    data = F.struct("total", F.col("events.event").alias("list"))
    bodies = pages.select("window_start", "chunk_no", "page_no", F.to_json(F.struct(F.lit("0").alias("code"), F.lit("").alias("msg"), data.alias("data"))).alias("body"))
    empty = json.dumps({"code": "0", "msg": "", "data": {"total": 0, "list": []}})
    return lambda requests: (requests.join(bodies, ["window_start", "chunk_no", "page_no"], "left")
                             .withColumn("body", F.coalesce("body", F.lit(empty))).withColumn("error", F.lit(None).cast("string")))


def first_requests(windows: DataFrame, doors: DataFrame) -> DataFrame:
    """Page 1 of every door chunk for each of ``windows`` (``window_start``)."""
    listed = F.array_sort(F.collect_list(F.struct("ordinal", F.col("door_id").cast("string").alias("door"))))
    chunks = [{"chunk_no": r["chunk_no"], "doors": r["doors"]} for r in  # the door list is short
              door_chunks(doors).groupBy("chunk_no").agg(listed["door"].alias("doors")).orderBy("chunk_no").collect()]
    each = F.from_json(F.lit(json.dumps(chunks)), "array<struct<chunk_no: int, doors: array<string>>>")
    return windows.select("window_start", F.inline(each)).withColumn("page_no", F.lit(1)).select(*REQUEST)


def landed_pages(windows: DataFrame, doors: DataFrame, fetch: Fetch, out: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The response to every page of every window, landed below ``out``, with its ``total`` and ``events``.

    No page is requested twice. Failed fetches are left out of the result and listed in
    ``{out}/failed`` with their message; of a chunk whose first page failed, no other is requested.
    """
    first = page_bodies(landed_table(fetch(first_requests(windows, doors)), f"{out}/pages/first"))
    pages = F.ceil(F.col("total") / page_size).cast("int")
    more = (first.where(F.col("ok") & (pages > 1))
            .withColumn("page_no", F.explode(F.sequence(F.lit(2), pages))).select(*REQUEST))
    rest = page_bodies(landed_table(fetch(more), f"{out}/pages/rest"))
    found = first.unionByName(rest)
    ok = F.coalesce("ok", F.lit(False))
    message = F.coalesce("error", F.when(F.col("parseable"), F.concat_ws(": ", "code", "msg")), F.lit("unreadable response"))
    found.where(~ok).select(*REQUEST, message.alias("message")).write.parquet(f"{out}/failed")
    return found.where(ok).select(*REQUEST, "total", "events")
