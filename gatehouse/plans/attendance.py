"""Attendance records: swipes to clean five-field records per window.

The pipeline is one declarative plan over any number of windows: valid swipes
of the attendance event type at active doors, joined to the person and door
lookups, assigned to 30-minute windows, de-duplicated, with employee codes
normalised after dedup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import (ATTENDANCE_EVENT_TYPE, COHORT_PREFIX, MIN_GAP_SECONDS,
                              SITE_OFFSET_SECONDS, WINDOW_SECONDS)
from gatehouse.functions.codes import normalise_code
from gatehouse.functions.times import instant, local_date, logtime_text, wall_seconds, window_floor
from gatehouse.operators.dedup import dedup_swipes, flag_kept, first_per_second, min_gap_keep
from gatehouse.operators.ingest import valid_swipes, with_validation
from gatehouse.operators.lookups import active_doors, attach_door, attach_person
from gatehouse.session import landed_table
from gatehouse.sources.tables import Tables

RECORD_FIELDS = ["employee_no", "logtime", "indicator", "location", "remarks"]
RECORD_COLUMNS = ["window_start", "eventId", *RECORD_FIELDS]


def attendance_candidates(valid: DataFrame, persons: DataFrame, doors: DataFrame,
                          event_type: int = ATTENDANCE_EVENT_TYPE, extra: Sequence[str] = ()) -> DataFrame:
    """Every eligible swipe as a record, before dedup and code rewrite.

    Columns: the record columns, plus ``sec`` (wall-clock seconds), ``event_ts``
    and ``personId`` for later steps, and the columns ``extra`` of the swipes.
    """
    ev = valid.where(F.col("eventType") == event_type)
    ev = attach_door(ev, active_doors(doors), how="inner")
    return as_records(attach_person(ev, persons), *extra)


def as_records(ev: DataFrame, *extra: str) -> DataFrame:
    """Swipes with their door and person as records, keeping the columns ``extra``."""
    return ev.select(
        *extra,
        window_floor(F.col("event_ts")).alias("window_start"),
        "eventId",
        F.col("personCode").alias("employee_no"),
        logtime_text(F.col("wall_clock")).alias("logtime"),
        "indicator",
        "location",
        F.lit("").alias("remarks"),
        wall_seconds(F.col("wall_clock")).alias("sec"),
        "event_ts",
        "personId")


def projection(cands: DataFrame) -> DataFrame:
    return cands.select(*RECORD_COLUMNS)


def _dedup_input(cands: DataFrame, scope: list[str]) -> DataFrame:
    return cands.select(*scope, "eventId", "employee_no", "sec", "logtime", "indicator",
                        "location", "remarks")


def kept_records(cands: DataFrame, gap: int = MIN_GAP_SECONDS, order: str = "desc") -> DataFrame:
    """Records dedup keeps per window, before the code rewrite."""
    return dedup_swipes(_dedup_input(cands, ["window_start"]), ["window_start"], gap, order)


def finalise(kept: DataFrame) -> DataFrame:
    """Apply the 'FW' to 'FW-' rewrite once, after dedup."""
    return kept.withColumn("employee_no", normalise_code(F.col("employee_no")))


def attendance_records(valid: DataFrame, persons: DataFrame, doors: DataFrame,
                       gap: int = MIN_GAP_SECONDS, order: str = "desc") -> DataFrame:
    cands = attendance_candidates(valid, persons, doors)
    return finalise(kept_records(cands, gap, order)).select(*RECORD_COLUMNS)


def cohort(records: DataFrame, prefix: str = COHORT_PREFIX) -> DataFrame:
    """Records whose normalised code starts with ``prefix`` (case-sensitive)."""
    return records.where(F.col("employee_no").startswith(prefix))


def with_window_partition(records: DataFrame) -> DataFrame:
    """Add ``window_date`` (local day) and ``window_slot`` (0-47) partition columns."""
    local_ts = F.unix_micros("window_start") + F.lit(SITE_OFFSET_SECONDS * 1_000_000)
    slot = F.floor((local_ts % 86_400_000_000) / (WINDOW_SECONDS * 1_000_000)).cast("int")
    return (records.withColumn("window_date", local_date(F.col("window_start")))
            .withColumn("window_slot", slot))


def write_records(records: DataFrame, path: str, by_window: bool = False) -> None:
    """Write records partitioned by local window date.

    With ``by_window`` the table is also partitioned by window slot, and only
    the windows present in ``records`` are replaced (dynamic partition
    overwrite); every other window keeps its stored rows.
    """
    parts = ["window_date", "window_slot"] if by_window else ["window_date"]
    w = with_window_partition(records)
    if not by_window:
        w = w.drop("window_slot")
    # Rebalance by the partition columns: few files per partition, while
    # adaptive execution splits a large day over several tasks.
    w = w.hint("rebalance", *parts).write.partitionBy(*parts)
    if by_window:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.mode("overwrite").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def sync_attendance(spark: SparkSession, tables: Tables, out: str) -> DataFrame:
    """Batch sync: quarantine invalid swipes, write records, return them read back."""
    validated = with_validation(tables.swipes)
    validated.where(F.col("reason").isNotNull()) \
        .select("eventId", "reason", "personId", "eventTime", "doorIndexCode", "receivedAt") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    records = attendance_records(valid_swipes(tables.swipes), tables.persons, tables.doors)
    write_records(records, f"{out}/records")
    return read_records(spark, f"{out}/records")


def min_gap_flags(cands: DataFrame, gap: int = MIN_GAP_SECONDS, order: str = "desc") -> DataFrame:
    """Every non-blank candidate with ``kept``: whether min-gap dedup keeps it."""
    named = cands.where(F.col("employee_no") != "")
    rows = _dedup_input(named, ["window_start"])
    kept = min_gap_keep(rows, ["window_start"], gap, order)
    return flag_kept(named.select("eventId", "window_start", "employee_no", "logtime"), kept) \
        .select("eventId", "window_start", "employee_no", "logtime", "kept")


def blank_employee_kept(cands: DataFrame) -> DataFrame:
    """Blank-employee records kept: the smallest eventId per window and log time."""
    blanks = cands.where(F.col("employee_no") == "").select("window_start", "eventId", "sec", "logtime",
                                                            F.col("employee_no"))
    return first_per_second(blanks, ["window_start", "employee_no"]).select(
        "eventId", "window_start", "logtime")


def window_summary(cands: DataFrame, records: DataFrame, with_cohort: bool = False,
                   prefix: str = COHORT_PREFIX) -> DataFrame:
    """Per window: candidates, records sent and repeat swipes skipped.

    Duplicates are counted before the cohort filter; rows the cohort drops
    count as neither sent nor duplicate.
    """
    c = cands.groupBy("window_start").agg(F.count("*").alias("candidates"))
    k = records.groupBy("window_start").agg(
        F.count("*").alias("_kept"),
        F.count_if(F.col("employee_no").startswith(prefix)).alias("_cohort"))
    sent = F.col("_cohort") if with_cohort else F.col("_kept")
    return (c.join(k, "window_start", "left").na.fill(0, ["_kept", "_cohort"])
            .select("window_start", "candidates", sent.cast("long").alias("sent"),
                    (F.col("candidates") - F.col("_kept")).cast("long").alias("duplicates")))


def daily_summary(records: DataFrame) -> DataFrame:
    """Records per local day of their window's start."""
    return (records.groupBy(local_date(F.col("window_start")).alias("day"))
            .agg(F.count("*").alias("records")))


def watchlist_alerts(cands: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every candidate record of a watched employee, compared before the rewrite."""
    from gatehouse.operators.broadcast import bounded_broadcast
    w = bounded_broadcast(watchlist.where(F.col("employee_no") != "").select("employee_no", "reason"))
    return cands.join(w, "employee_no", "inner").select(
        "eventId", "employee_no", "logtime", "location", "indicator", "reason")


def range_records(valid: DataFrame, persons: DataFrame, doors: DataFrame,
                  start: str | None = None, end: str | None = None,
                  gap: int = MIN_GAP_SECONDS, order: str = "desc", out: str | None = None) -> DataFrame:
    """Records of ``[start, end)`` deduplicated as one scope (the whole range).

    Dedup reads its input more than once; with ``out``, a new folder, the input is stored there first.
    """
    if start is not None:
        valid = valid.where(F.col("event_ts") >= instant(start))
    if end is not None:
        valid = valid.where(F.col("event_ts") < instant(end))
    cands = _dedup_input(attendance_candidates(valid, persons, doors), [])
    kept = dedup_swipes(landed_table(cands, out) if out else cands, [], gap, order, split_pieces=True)
    return finalise(kept).select("eventId", *RECORD_FIELDS)


def backfill_merge(spark: SparkSession, tables: Tables, cutoff: str, out: str) -> DataFrame:
    """Store records of swipes received by ``cutoff``, then merge later swipes.

    Only windows holding a valid swipe received after the cutoff are
    recomputed, from all swipes, and their partitions replaced; other windows
    keep their stored rows.
    """
    cut = instant(cutoff)
    raw = tables.swipes
    stored = attendance_records(valid_swipes(raw.where(F.col("receivedAt") <= cut)),
                                tables.persons, tables.doors)
    path = f"{out}/attendance"
    write_records(stored, path, by_window=True)
    touched = (with_validation(raw.where(F.col("receivedAt") > cut))
               .where(F.col("reason").isNull())
               .select(window_floor(F.col("event_ts")).alias("window_start")).distinct())
    valid = valid_swipes(raw)
    cands = attendance_candidates(valid, tables.persons, tables.doors) \
        .join(touched, "window_start", "left_semi")
    merged = finalise(kept_records(cands)).select(*RECORD_COLUMNS)
    write_records(merged, path, by_window=True)
    return read_records(spark, path)


def _candidates_sql() -> str:
    from gatehouse.operators.ingest import VALID_SWIPES_CTE
    return "WITH" + VALID_SWIPES_CTE + """,
cands AS (
  SELECT make_timestamp((epoch_us(v.event_ts) // 1800000000) * 1800000000) AS window_start, v.eventId,
    coalesce(p.personCode, '') AS employee_no, strftime(v.wall_clock, '%Y-%m-%d %H:%M:%S') AS logtime,
    coalesce(d.indicator, '') AS indicator, d.doorName AS location, '' AS remarks
  FROM valid v JOIN doors d ON v.door_code = d.door_id AND d.type = 'Door'
  LEFT JOIN (SELECT * FROM persons WHERE code = '0') p ON v.personId = p.personId
  WHERE v.eventType = 196893)"""


# Reference SQL (DuckDB): every eligible swipe as a record, before dedup.
ATTENDANCE_PROJECTION_SQL = _candidates_sql() + "\nSELECT * FROM cands"

# Reference SQL (DuckDB): blank employees, smallest eventId per window and log time.
BLANK_EMPLOYEE_DEDUP_SQL = _candidates_sql() + """
SELECT min(eventId) AS eventId, window_start, logtime FROM cands WHERE employee_no = ''
GROUP BY window_start, logtime"""

# Reference SQL (DuckDB): watchlist matches on the raw code.
WATCHLIST_ALERTS_SQL = _candidates_sql() + """
SELECT c.eventId, c.employee_no, c.logtime, c.location, c.indicator, w.reason
FROM cands c JOIN watchlist w ON c.employee_no = w.employee_no WHERE c.employee_no <> ''"""
