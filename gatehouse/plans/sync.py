"""Delivering attendance records to the sink, resuming, and the scheduler tick.

A window's records are numbered in source order, packed into page-aligned
batches and sent batch by batch; a window stops at its first outage while
other windows go on. Every record's outcome goes to an append-only ledger,
and window state for unfinished windows is derived from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import RETRY_LIMIT, WINDOW_SECONDS
from gatehouse.functions.times import add_seconds, instant, iso_text, local_date, logtime_text, parse_instant, wall_seconds, window_floor
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.operators.dedup import dedup_swipes
from gatehouse.operators.delivery import RECORD_FIELDS, Sender, deliver, fault_context, write_ledger
from gatehouse.operators.lookups import active_doors, attach_door, attach_person
from gatehouse.operators.paging import in_batches, numbered_events
from gatehouse.plans.attendance import cohort, finalise
from gatehouse.plans.retry import queue, retry_round
from gatehouse.plans.state import state_identity_check
from gatehouse.session import landed_table
from gatehouse.sources.state import pending_records, state_table
from gatehouse.sources.tables import Tables


def _window_text(df: DataFrame) -> DataFrame:
    return (df.withColumn("start", iso_text(F.col("window_start")))
            .withColumn("end", iso_text(add_seconds(F.col("window_start"), WINDOW_SECONDS))))


#: What delivery needs to know of a valid swipe.
SWIPE_COLUMNS = ["eventId", "personId", "eventType", "door_code", "event_ts", "wall_clock"]


def in_windows(valid: DataFrame, windows: DataFrame) -> DataFrame:
    """What delivery needs of the swipes of ``windows`` (``window_start``)."""
    named = bounded_broadcast(windows.select("window_start"))
    return (valid.select(*SWIPE_COLUMNS, window_floor(F.col("event_ts")).alias("window_start"))
            .join(named, "window_start", "left_semi").drop("window_start"))


def fresh_calls(valid: DataFrame, persons: DataFrame, doors: DataFrame,
                resume: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """Call rows for kept records, batched by whole pages in source order.

    ``group`` leaves out, before batches are packed, employees whose final code does not start with it.

    With ``resume`` (``window_start``, ``after_page``), only pages after
    ``after_page`` of those windows are sent, re-packed from the first of them.
    """
    # Texts are added last: until then records are shuffled and packed by numbers alone.
    numbered = numbered_events(valid, doors, extra=["personId", "door_code", "wall_clock"])
    swipes = attach_person(numbered, persons).select(
        "window_start", "eventId", "page_no", "seq", "door_code", "wall_clock", F.col("personCode").alias("employee_no"),
        wall_seconds(F.col("wall_clock")).alias("sec"))
    kept = finalise(dedup_swipes(swipes, ["window_start"])).drop("sec")
    if group:
        kept = cohort(kept, group)
    if resume is not None:
        kept = kept.join(resume, "window_start").where(F.col("page_no") > F.col("after_page")).drop("after_page")
    located = attach_door(in_batches(kept), active_doors(doors).dropDuplicates(["door_id"]), how="inner")
    recs = _window_text(located).withColumns({"logtime": logtime_text(F.col("wall_clock")), "remarks": F.lit("")})
    return recs.select(
        F.col("start").alias("group_id"),
        F.concat_ws("#", "start", F.col("batch_no").cast("string")).alias("call_id"),
        "batch_no", "position", *RECORD_FIELDS, "start", "end", "window_start", "page_no", "eventId",
        F.lit("fresh").alias("phase"))


def send_calls(spark: SparkSession, calls: DataFrame, sink_faults: DataFrame, out: str,
            sender: Sender) -> DataFrame:
    """Send ``calls``, add the outcomes to the ledger below ``out`` and return this run's part of it.

    The calls are written once and read back, so that sending and the ledger share one
    computation of them and a lost executor does not number or pack the records anew.
    """
    run = uuid.uuid4().hex
    calls = fault_context(calls, "start", sink_faults)
    calls.write.parquet(f"{out}/calls/{run}")
    calls = spark.read.schema(calls.schema).parquet(f"{out}/calls/{run}")
    write_ledger(deliver(calls, sender, log=f"{out}/sends/{run}", with_calls=True), f"{out}/ledger", run)
    ledger = spark.read.parquet(f"{out}/ledger").where(F.col("run_id") == run)
    (ledger.where(F.col("status") == "rejected")
     .select(F.concat_ws(" → ", "start", "end").alias("window"),
             F.struct(*RECORD_FIELDS).alias("record"))
     .write.mode("append").json(f"{out}/dead_letters"))
    window_status(ledger).withColumn("run_id", F.lit(run)).write.mode("append").parquet(f"{out}/window_status")
    return ledger


def window_status(ledger: DataFrame) -> DataFrame:
    """One row per window run: batches, records sent and dead-lettered, outcome."""
    return ledger.groupBy("group_id").agg(
        F.countDistinct("call_id").alias("batches"),
        F.count_if(F.col("status") == "sent").alias("sent"),
        F.count_if(F.col("status") == "rejected").alias("dead_lettered"),
        F.count_if(F.col("status").isin("pending", "undelivered")).alias("unfinished"),
    ).withColumn("outcome", F.when(F.col("unfinished") > 0, F.lit("outage")).otherwise(F.lit("complete")))


def deliver_attendance(spark: SparkSession, tables: Tables, valid: DataFrame, out: str,
                       sender: Sender, persons: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """Send every window's records, or those of one ``group``; return the ledger read back. ``persons`` replaces the person table."""
    people = tables.persons if persons is None else persons
    return send_calls(spark, fresh_calls(valid, people, tables.doors, group=group), tables.sink_faults, out, sender)


def resume_points(states: DataFrame, doors: DataFrame) -> DataFrame:
    """Per usable document: its window, pending batch and the page fresh sending starts after.

    Fresh sending starts after the pending batch's last page (or the saved page
    when there is no pending batch). The pages of a document whose identity no
    longer matches were numbered over other doors, so it resumes from page 0.
    """
    s = state_table(states)
    ident = state_identity_check(states, doors)
    return (s.join(ident, "file_name")
            .withColumn("window_start", window_floor(parse_instant(F.col("start"))))
            .withColumn("after_page", F.when(F.col("matches"), F.greatest(
                "resume_page", F.coalesce(F.array_max("pending_pages"), F.lit(0)))).otherwise(F.lit(0))))


def pending_call_id() -> Column:
    return F.concat_ws("#", "start", "file_name", F.lit("pending"))


def pending_calls(points: DataFrame) -> DataFrame:
    recs = pending_records(points.select("file_name", "start", "end", "page", "pending_pages", "records",
                                         F.col("file_name").isNotNull().alias("has_query")))
    return (recs.join(points.select("file_name", "window_start"), "file_name")
            .select(F.coalesce("start", "file_name").alias("group_id"),
                    pending_call_id().alias("call_id"),
                    F.lit(0).alias("batch_no"), "position", *RECORD_FIELDS, "start", "end",
                    "window_start", F.lit(None).cast("int").alias("page_no"),
                    F.lit(None).cast("string").alias("eventId"), F.lit("pending").alias("phase")))


def pending_first(valid: DataFrame, persons: DataFrame, doors: DataFrame, states: DataFrame,
                  only: DataFrame | None = None, group: str | None = None, out: str | None = None) -> DataFrame:
    """Pending batch first (verbatim, in order), then the window's later pages.

    Pending records skip dedup and the code rewrite: they were final when
    saved. Every document's pending batch is sent, also when a window has
    several; its fresh pages follow the furthest one that a matching document
    reached. ``only`` restricts to these documents (``file_name``). The swipes of their windows are
    read more than once; with ``out``, a new folder, they are stored there first.
    """
    points = resume_points(states, doors)
    if only is not None:
        points = points.join(only.select("file_name"), "file_name", "left_semi")
    resume = (points.where(F.col("window_start").isNotNull())
              .groupBy("window_start").agg(F.max("after_page").alias("after_page")))
    valid = in_windows(valid, resume)
    if out:
        valid = landed_table(valid, out)
    return pending_calls(points).unionByName(fresh_calls(valid, persons, doors, resume, group))


def resume_windows(spark: SparkSession, tables: Tables, valid: DataFrame, out: str,
                   sender: Sender, only: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """Finish windows from their saved state; an outage leaves a window unfinished."""
    calls = pending_first(valid, tables.persons, tables.doors, tables.window_states, only, group, f"{out}/swipes")
    return send_calls(spark, calls, tables.sink_faults, out, sender)


def undelivered(valid: DataFrame, doors: DataFrame, states: DataFrame) -> DataFrame:
    """Events on pages after their window's last delivered page (0 without matching state)."""
    points = resume_points(states, doors).where(F.col("matches"))
    last = points.groupBy("window_start").agg(F.max("page").alias("_last"))
    n = numbered_events(valid, doors)
    return (n.join(last, "window_start", "left")
            .where(F.col("page_no") > F.coalesce(F.col("_last"), F.lit(0)))
            .select("eventId", "window_start", "chunk_no", "page_no", "seq"))


def tick(spark: SparkSession, tables: Tables, valid: DataFrame, now: str, out: str,
         sender: Sender, limit: int = RETRY_LIMIT, group: str | None = None) -> DataFrame:
    """One scheduler tick at ``now``.

    Sends the last closed window and every queued window, settles the queue by
    what the sink accepted (writing back what stays queued, and queueing the
    closed window if it failed), and, when the tick is at local midnight,
    reports how many records of the closing day were sent. Give the same
    ``out`` to every tick: the day's total is taken from the ledger there.
    Returns report rows ``(kind, window, value)``.
    """
    now_ts = instant(now)
    closed = add_seconds(window_floor(now_ts), -WINDOW_SECONDS)
    closed_start = iso_text(closed)
    q = queue(tables.failed_windows)
    due = (q.select(window_floor(parse_instant(F.col("start"))).alias("window_start"))
           .unionByName(spark.range(1).select(closed.alias("window_start"))).distinct())
    # Naming the days, of which there are few, lets a store of swipes by day leave out all others.
    days = [r.day for r in due.select(local_date(F.col("window_start")).alias("day")).distinct().collect() if r.day]
    window_valid = landed_table(in_windows(valid.where(F.col("event_date").isin(days)), due), f"{out}/swipes/{uuid.uuid4().hex}")
    sent_now = window_status(send_calls(spark, fresh_calls(window_valid, tables.persons, tables.doors, group=group),
                                     tables.sink_faults, out, sender))
    status = sent_now.where(F.col("group_id") == closed_start)
    failed = (sent_now.where(F.col("outcome") == "outage")
              .select(F.col("group_id").alias("_window"), F.lit(False).alias("_ok")))
    # A window with nothing to send has no status and counts as recovered.
    reruns = (q.join(failed, iso_text(window_floor(parse_instant(F.col("start")))) == F.col("_window"), "left")
              .select("start", "end", F.coalesce("_ok", F.lit(True)).alias("ok")))
    rounds = retry_round(q, reruns, limit)
    failed_now = (status.where(F.col("outcome") == "outage")
                  .select(F.col("group_id").alias("start"))
                  .withColumn("end", iso_text(add_seconds(closed, WINDOW_SECONDS)))
                  .withColumn("attempts", F.lit(0))
                  .join(q, ["start", "end"], "left_anti"))
    still = rounds.where(F.col("status") == "queued").select("start", "end", "attempts")
    still.unionByName(failed_now).write.mode("overwrite").parquet(f"{out}/failed_windows")
    report = status.select(F.lit("window").alias("kind"), F.col("group_id").alias("window"),
                           F.col("sent").cast("long").alias("value"))
    retried = rounds.groupBy("status").agg(F.count("*").alias("value")).select(
        F.concat(F.lit("retry_"), F.col("status")).alias("kind"), F.lit(None).cast("string").alias("window"),
        "value")
    midnight = (F.unix_micros(window_floor(now_ts)) + F.lit(8 * 3600 * 1_000_000)) % 86_400_000_000 == 0
    day_text = F.substring(closed_start, 1, 10)
    # A window sent again repeats the records that got through before.
    day = (spark.read.parquet(f"{out}/ledger")
           .where((F.col("status") == "sent") & (F.substring("start", 1, 10) == day_text))
           .agg(F.count_distinct("eventId").alias("value"))
           .where(midnight)
           .select(F.lit("day_total").alias("kind"), day_text.alias("window"), "value"))
    return report.unionByName(retried).unionByName(day)
