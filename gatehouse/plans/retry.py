"""The failed-window retry queue: merging, retry rounds and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import RETRY_LIMIT
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.sources.pages import page_bodies


def queue(failed: DataFrame) -> DataFrame:
    """One entry per (start, end) with the greatest attempts among its rows."""
    return failed.groupBy("start", "end").agg(F.max("attempts").cast("int").alias("attempts"))


def merge_failed(failed: DataFrame, new_windows: DataFrame) -> DataFrame:
    """Queue plus each new (start, end) not already queued, with 0 attempts."""
    q = queue(failed)
    new = (new_windows.select("start", "end").distinct()
           .join(q.select("start", "end"), ["start", "end"], "left_anti")
           .withColumn("attempts", F.lit(0)))
    return q.unionByName(new)


def rerun_outcomes(entries: DataFrame, sink_faults: DataFrame) -> DataFrame:
    """Whether a rerun of each window succeeds against the fault-plan sink.

    A rerun fails when the sink is down for the window ('outage'); batches the
    sink refuses only in part are isolated and still complete the window.
    """
    outages = bounded_broadcast(sink_faults.where(F.col("fault") == "outage")
                                .select(F.col("window_start").alias("start")).distinct()
                                .withColumn("_down", F.lit(True)))
    return (entries.join(outages, "start", "left")
            .withColumn("ok", ~F.coalesce(F.col("_down"), F.lit(False))).drop("_down"))


def retry_round(entries: DataFrame, outcomes: DataFrame, limit: int = RETRY_LIMIT) -> DataFrame:
    """One round: recovered entries keep attempts; others gain one, given up at ``limit``."""
    j = entries.join(outcomes.select("start", "end", "ok"), ["start", "end"], "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    attempts = F.when(ok, F.col("attempts")).otherwise(F.col("attempts") + 1)
    status = (F.when(ok, F.lit("recovered"))
              .when(F.col("attempts") + 1 >= limit, F.lit("gave_up")).otherwise(F.lit("queued")))
    return j.select("start", "end", status.alias("status"), attempts.cast("int").alias("attempts"))


def rounds_to_settle(entries: DataFrame, outcomes: DataFrame, limit: int = RETRY_LIMIT) -> DataFrame:
    """Final status, attempts and number of rounds of each entry.

    A window's rerun outcome does not change between rounds (it is fixed by
    the sink's state for that window), so repeating ``retry_round`` until no
    entry is queued has a closed form: a recovered window settles in round 1;
    a failing one gains one attempt per round until it reaches ``limit``.
    """
    j = entries.join(outcomes.select("start", "end", "ok"), ["start", "end"], "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    rounds = F.when(ok, F.lit(1)).otherwise(F.greatest(F.lit(1), F.lit(limit) - F.col("attempts")))
    return j.select("start", "end",
                    F.when(ok, F.lit("recovered")).otherwise(F.lit("gave_up")).alias("status"),
                    F.when(ok, F.col("attempts")).otherwise(F.col("attempts") + rounds).cast("int")
                    .alias("attempts"),
                    rounds.cast("int").alias("rounds"))


def failure_alerts(verdicts: DataFrame, page_responses: DataFrame, round_result: DataFrame) -> DataFrame:
    """Alert rows: each outage batch, each failed page fetch, one given-up digest."""
    outage = verdicts.where(F.col("verdict") == "outage").select(
        F.lit("outage").alias("kind"), F.col("file_name").alias("subject"),
        F.col("start").alias("window"), F.lit(1).cast("long").alias("count"))
    pages = page_bodies(page_responses)
    fetch = pages.where(F.col("parseable") & (F.col("code") != "0")).select(
        F.lit("fetch_error").alias("kind"), F.col("fetch_id").cast("string").alias("subject"),
        F.col("window_start").alias("window"), F.lit(1).cast("long").alias("count"))
    gave = (round_result.where(F.col("status") == "gave_up")
            .agg(F.count("*").alias("count"),
                 F.array_join(F.array_sort(F.collect_list("start")), ", ").alias("window"))
            .where(F.col("count") > 0)
            .select(F.lit("gave_up").alias("kind"), F.lit(None).cast("string").alias("subject"),
                    "window", F.col("count").cast("long")))
    return outage.unionByName(fetch).unionByName(gave)


# Reference SQL (DuckDB): one retry round, and rounds repeated until settled.
_QUEUE_SQL = """
q AS (SELECT start, "end", max(attempts) AS attempts FROM failed_windows GROUP BY start, "end"),
o AS (SELECT DISTINCT window_start FROM sink_faults WHERE fault = 'outage')"""

FAILED_WINDOW_RETRY_SQL = "WITH" + _QUEUE_SQL + """
SELECT q.start, q."end",
  CASE WHEN o.window_start IS NULL THEN 'recovered' WHEN q.attempts + 1 >= 10 THEN 'gave_up'
       ELSE 'queued' END AS status,
  CASE WHEN o.window_start IS NULL THEN q.attempts ELSE q.attempts + 1 END AS attempts
FROM q LEFT JOIN o ON q.start = o.window_start"""

RETRY_ROUNDS_TO_SETTLE_SQL = "WITH RECURSIVE" + _QUEUE_SQL + """,
r(start, "end", status, attempts, rounds) AS (
  SELECT q.start, q."end",
    CASE WHEN o.window_start IS NULL THEN 'recovered' WHEN q.attempts + 1 >= 10 THEN 'gave_up'
         ELSE 'queued' END,
    CASE WHEN o.window_start IS NULL THEN q.attempts ELSE q.attempts + 1 END, 1
  FROM q LEFT JOIN o ON q.start = o.window_start
  UNION ALL
  SELECT r.start, r."end",
    CASE WHEN o.window_start IS NULL THEN 'recovered' WHEN r.attempts + 1 >= 10 THEN 'gave_up'
         ELSE 'queued' END,
    CASE WHEN o.window_start IS NULL THEN r.attempts ELSE r.attempts + 1 END, r.rounds + 1
  FROM r LEFT JOIN o ON r.start = o.window_start WHERE r.status = 'queued')
SELECT start, "end", status, attempts, rounds FROM r WHERE status <> 'queued'"""
