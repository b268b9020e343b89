"""Reports over saved window state: scans, validation, keys and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE
from gatehouse.functions.codes import blank
from gatehouse.functions.jsontext import json_member, json_object, json_quote
from gatehouse.functions.keys import window_key
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.operators.lookups import active_doors
from gatehouse.sources.state import RECORD, pending_batches, pending_records, state_table

# A sink log time: 4 digits '-' 2 '-' 2, one space, 2 ':' 2 ':' 2 (shape only).
LOGTIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def record_issues(employee_no, logtime, location):
    """Issues of a record, in order; white space counts as content."""
    return F.array_compact(F.array(
        F.when(blank(employee_no), F.lit("empty employee_no")),
        F.when(~F.coalesce(logtime.rlike(LOGTIME_SHAPE), F.lit(False)), F.lit("bad logtime")),
        F.when(blank(location), F.lit("empty location"))))


def record_validation(states: DataFrame) -> DataFrame:
    recs = pending_records(pending_batches(states, require_query=False))
    return recs.select("file_name", "position",
                       record_issues(F.col("employee_no"), F.col("logtime"), F.col("location")).alias("issues"))


def pending_record_scan(states: DataFrame) -> DataFrame:
    recs = pending_records(pending_batches(states, require_query=False))
    return recs.select("file_name", "position", "pages", *[f.name for f in RECORD.fields])


def batch_summary(states: DataFrame) -> DataFrame:
    """Per pending batch: pages, record count, least and greatest non-empty log time."""
    b = pending_batches(states)
    times = F.filter(F.transform("records", lambda r: r["logtime"]),
                     lambda t: t.isNotNull() & (t != ""))
    return b.select("file_name", F.col("pending_pages").alias("pages"),
                    F.col("pending_records").alias("records"),
                    F.array_min(times).alias("min_logtime"), F.array_max(times).alias("max_logtime"))


def batch_json_payload(states: DataFrame) -> DataFrame:
    """Each pending batch as the JSON array text the sink receives."""
    recs = pending_records(pending_batches(states))
    text = json_object(*[json_member(f.name, json_quote(F.coalesce(F.col(f.name), F.lit(""))))
                         for f in RECORD.fields])
    per = recs.select("file_name", "position", text.alias("_t"))
    return (per.groupBy("file_name")
            .agg(F.sort_array(F.collect_list(F.struct("position", "_t"))).alias("_r"))
            .select("file_name",
                    F.concat(F.lit("["), F.array_join(F.transform("_r", lambda x: x["_t"]), ", "),
                             F.lit("]")).alias("payload")))


def window_keys(states: DataFrame) -> DataFrame:
    s = state_table(states)
    return s.select("file_name", window_key(F.col("start"), F.col("end"), F.col("doors"),
                                            F.col("event_type")).alias("key"))


def stale_state_files(states: DataFrame) -> DataFrame:
    k = window_keys(states).withColumn("expected_name", F.concat("key", F.lit(".json")))
    return k.where(F.col("file_name") != F.col("expected_name")).select("file_name", "expected_name")


def current_doors(doors: DataFrame) -> DataFrame:
    """One row: active door ids as text, sorted as text."""
    return active_doors(doors).agg(
        F.array_sort(F.collect_list(F.col("door_id").cast("string"))).alias("_current"))


def state_identity_check(states: DataFrame, doors: DataFrame,
                         event_type: int = ATTENDANCE_EVENT_TYPE) -> DataFrame:
    """Whether each document still matches the current window identity.

    The stored door list (sorted) is joined by value to the single current
    list, so the check is an equi-join, not a comparison against every row.
    """
    s = state_table(states).withColumn("_sorted", F.array_sort("doors"))
    cur = bounded_broadcast(current_doors(doors).withColumn("_hit", F.lit(True)), 1)
    j = s.join(cur, s["_sorted"] == cur["_current"], "left")
    matches = F.coalesce(F.col("_hit"), F.lit(False)) & F.coalesce(F.col("event_type") == event_type,
                                                                    F.lit(False))
    return j.select("file_name", matches.alias("matches"),
                    F.when(matches, F.col("page")).otherwise(F.lit(0)).alias("resume_page"))


def orphan_windows(states: DataFrame, failed: DataFrame) -> DataFrame:
    """Usable documents whose (start, end) is not queued for retry."""
    q = failed.select("start", "end").distinct()
    return (state_table(states).join(q, ["start", "end"], "left_anti")
            .select("file_name", "start", "end", "page"))
