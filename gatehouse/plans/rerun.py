"""Running windows again from their saved progress, and saving how far they get."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE, WINDOW_SECONDS
from gatehouse.functions.keys import window_key
from gatehouse.functions.times import add_seconds, instant, iso_text, parse_instant, window_floor
from gatehouse.operators.delivery import RECORD_FIELDS, Sender
from gatehouse.plans.state import current_doors
from gatehouse.plans.sync import fresh_calls, in_windows, pending_call_id, pending_calls, resume_points, send_calls
from gatehouse.session import landed_table
from gatehouse.sources.state import state_table
from gatehouse.sources.tables import Tables
from gatehouse.sources.versions import VersionedTables

#: Ledger rows that did not get through.
UNFINISHED = "status in ('pending', 'undelivered')"


def saved_windows(states: DataFrame) -> DataFrame:
    """``window_start`` of every window with a usable state document."""
    return state_table(states).select(window_floor(parse_instant(F.col("start"))).alias("window_start")).where("window_start is not null").distinct()


def windows_between(spark: SparkSession, start: str, end: str | None = None) -> DataFrame:
    """``window_start`` of the windows that begin in [start, end), or of the one that holds ``start``."""
    first = window_floor(instant(start))
    last = add_seconds(instant(end), -1) if end else first
    count = F.floor((F.unix_seconds(last) - F.unix_seconds(first)) / WINDOW_SECONDS).cast("int")
    steps = F.when(count >= 0, F.sequence(F.lit(0), count))
    return spark.range(1).select(F.explode(steps).alias("n")).select(
        F.timestamp_seconds(F.unix_seconds(first) + F.col("n") * WINDOW_SECONDS).alias("window_start"))


def rerun_windows(spark: SparkSession, tables: Tables, valid: DataFrame, out: str, store: VersionedTables, windows: DataFrame,
                  sender: Sender, reset: bool = False, group: str | None = None) -> DataFrame:
    """Deliver ``windows`` (``window_start``) from where they stopped, and one row for each: how it ended.

    The saved states come from ``store``, or from ``tables`` before its first commit. A window's
    pending batches go out first, then the pages after its last one. With ``reset`` the saved
    states of these windows are forgotten, so they start at page 1. A window that is complete
    loses its states. One that an outage stopped keeps the pending batches that did not get
    through, and a document with its last settled page and the batch at which it stopped.
    The retry queue, which the same store may hold, stays as it is.
    """
    states = store.read("states", tables.sync_states)
    windows = landed_table(windows.distinct(), f"{out}/windows")
    own = landed_table(resume_points(states, tables.doors).join(windows, "window_start", "left_semi"), f"{out}/points")
    points = own.limit(0) if reset else own
    furthest = points.groupBy("window_start").agg(F.max("after_page").alias("after_page"))
    resume = windows.join(furthest, "window_start", "left").na.fill(0, ["after_page"])
    due = landed_table(in_windows(valid, windows), f"{out}/swipes")
    calls = pending_calls(points).unionByName(fresh_calls(due, tables.persons, tables.doors, resume, group))
    ledger = send_calls(spark, calls, tables.sink_faults, out, sender)

    stuck = (points.withColumn("call_id", pending_call_id())
             .join(ledger.where(UNFINISHED).select("call_id"), "call_id", "left_semi").select("file_name"))
    progress = stopped_windows(ledger, points.join(stuck, "file_name", "left_anti"), tables.doors)
    kept = states.join(own.select("file_name").join(stuck, "file_name", "left_anti"), "file_name", "left_anti")
    taken = kept.select("file_name", F.lit(True).alias("taken"))
    name = F.when(F.col("taken"), F.concat(F.regexp_replace("file_name", r"\.json$", "-"), F.lit(f"{uuid.uuid4().hex}.json"))).otherwise(F.col("file_name"))
    named = progress.join(taken, "file_name", "left").select(name.alias("file_name"), "content", F.current_timestamp().alias("modified_at"))
    store.commit({"failed_windows": store.read("failed_windows", tables.failed_windows),
                  "states": kept.unionByName(named, allowMissingColumns=True)})

    ended = ledger.groupBy("window_start").agg(*(F.count_if(F.col("status") == s).alias(s) for s in ("sent", "rejected")),
                                              F.count_if(F.expr(UNFINISHED)).alias("unfinished"))
    return (windows.join(ended, "window_start", "left").na.fill(0, ["sent", "rejected", "unfinished"])
            .select(iso_text(F.col("window_start")).alias("start"), iso_text(add_seconds(F.col("window_start"), WINDOW_SECONDS)).alias("end"),
                    F.when(F.col("unfinished") > 0, "stopped").otherwise("complete").alias("outcome"), "sent", "rejected", "unfinished"))


def stopped_windows(ledger: DataFrame, settled: DataFrame, doors: DataFrame) -> DataFrame:
    """A state document (``file_name``, ``content``) for every window of ``ledger`` that an outage stopped.

    ``settled`` has the resume points whose pending batch got through; its pages count as
    delivered. A window without a delivered page and without a stopped batch needs no document.
    """
    done = settled.groupBy("window_start").agg(F.max("after_page").alias("before"))
    failed = (F.col("phase") == "fresh") & (F.col("status") == "pending")
    record = F.struct("position", F.struct(*RECORD_FIELDS).alias("record"))
    reached = ledger.groupBy("window_start").agg(
        F.count_if(F.expr(UNFINISHED)).alias("unfinished"),
        F.max(F.when(~F.expr(UNFINISHED), F.col("page_no"))).alias("page"),
        F.array_sort(F.collect_set(F.when(failed, F.col("page_no")))).alias("pages"),
        F.array_sort(F.collect_list(F.when(failed, record))).alias("records"))
    active = F.lit(current_doors(doors).first()["_current"]).cast("array<string>")
    query = F.struct(iso_text(F.col("window_start")).alias("start"), iso_text(add_seconds(F.col("window_start"), WINDOW_SECONDS)).alias("end"),
                     active.alias("doors"), F.lit(ATTENDANCE_EVENT_TYPE).alias("event_type"))
    pending = F.when(F.size("records") > 0, F.struct("pages", F.col("records.record").alias("records")))
    stopped = (reached.where("unfinished > 0 and window_start is not null").join(done, "window_start", "left")
               .withColumn("page", F.coalesce(F.greatest("page", "before"), F.lit(0))).where("page > 0 or size(records) > 0")
               .select(query.alias("query"), "page", pending.alias("pending")))
    key = window_key(*(F.col(f"query.{c}") for c in ("start", "end", "doors", "event_type")))
    return stopped.select(F.concat(key, F.lit(".json")).alias("file_name"), F.to_json(F.struct("query", "page", "pending")).alias("content"))
