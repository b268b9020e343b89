"""Syncing failed windows again in full, from the progress that was saved for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import RETRY_LIMIT
from gatehouse.functions.times import parse_instant, window_floor
from gatehouse.operators.delivery import Sender
from gatehouse.plans.retry import queue, retry_round
from gatehouse.plans.sync import fresh_calls, in_windows, pending_calls, resume_points, send_calls
from gatehouse.session import landed_table
from gatehouse.sources.state import state_table
from gatehouse.sources.tables import Tables
from gatehouse.sources.versions import VersionedTables

SETTLED = ["start", "end", "status", "attempts", "sent", "rejected"]


def resync_failed(spark: SparkSession, tables: Tables, valid: DataFrame, out: str, store: VersionedTables,
                  sender: Sender, limit: int = RETRY_LIMIT, group: str | None = None) -> DataFrame:
    """One round over the retry queue: every window is delivered from where it stopped, and the queue is settled.

    The queue and the saved states come from ``store``, or from ``tables`` before its first
    commit. A window's pending batches go out first, then the pages after its last one; without
    a saved state it starts at page 1. It has recovered when no record of it is left pending.
    Recovered and given-up windows leave the queue, and the states of recovered ones are removed;
    both tables change in one commit. One alert lists all windows given up in this round.
    """
    failed, states = store.read("failed_windows", tables.failed_windows), store.read("states", tables.sync_states)
    entries = landed_table(queue(failed).withColumn("window_start", window_floor(parse_instant(F.col("start")))), f"{out}/entries")
    saved = state_table(states).select("file_name", "start", "end").join(entries.select("start", "end"), ["start", "end"], "left_semi")
    points = landed_table(resume_points(states, tables.doors).join(saved.select("file_name"), "file_name", "left_semi"), f"{out}/points")
    furthest = points.groupBy("window_start").agg(F.max("after_page").alias("after_page"))
    resume = (entries.where("window_start is not null").select("window_start").distinct().join(furthest, "window_start", "left")
              .select("window_start", F.coalesce("after_page", F.lit(0)).alias("after_page")))
    due = landed_table(in_windows(valid, resume), f"{out}/swipes")
    calls = pending_calls(points).unionByName(fresh_calls(due, tables.persons, tables.doors, resume, group))
    ledger = send_calls(spark, calls, tables.sink_faults, out, sender)

    per_window = ledger.groupBy("window_start").agg(*(F.count_if(F.col("status") == s).alias(s) for s in ("sent", "rejected", "pending")))
    counted = entries.join(per_window, "window_start", "left").na.fill(0, ["sent", "rejected", "pending"])
    settled = retry_round(entries.drop("window_start"), counted.select("start", "end", (F.col("pending") == 0).alias("ok")), limit)
    result = landed_table(settled.join(counted.select("start", "end", "sent", "rejected"), ["start", "end"]).select(*SETTLED), f"{out}/settled")

    given_up = result.where(F.col("status") == "gave_up").agg(F.count("*").alias("count"), F.array_sort(F.collect_list("start")).alias("windows"))
    given_up.where("count > 0").write.parquet(f"{out}/alerts")
    recovered = saved.join(result.where(F.col("status") == "recovered"), ["start", "end"], "left_semi").select("file_name")
    store.commit({"failed_windows": result.where(F.col("status") == "queued").select("start", "end", "attempts"),
                  "states": states.join(recovered, "file_name", "left_anti")})
    return result
