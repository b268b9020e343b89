"""Data-quality and lookup reports over swipes and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE, WINDOW_SECONDS
from gatehouse.functions.codes import normalise_code
from gatehouse.functions.times import add_seconds, iso_text, logtime_text, window_floor
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.operators.ingest import VALID_SWIPES_CTE as _V
from gatehouse.operators.lookups import active_doors, at_active_doors

RAW_COLUMNS = ["eventId", "personId", "personName", "eventTime", "doorIndexCode", "eventType",
               "temperatureStatus", "maskStatus"]


def redelivered_events(raw: DataFrame) -> DataFrame:
    """eventIds delivered more than once, valid or not, with arrival span and ``differs``.

    ``differs`` compares the least and greatest row (as structs, nulls equal)
    of the columns other than receivedAt: equal only when all copies agree.
    """
    other = F.struct(*[F.col(c) for c in RAW_COLUMNS if c != "eventId"])
    g = raw.groupBy("eventId").agg(
        F.count("*").alias("copies"),
        F.min("receivedAt").alias("first_received"),
        F.max("receivedAt").alias("last_received"),
        F.min(other).alias("_lo"), F.max(other).alias("_hi"))
    return (g.where(F.col("copies") > 1)
            .select("eventId", "copies", "first_received", "last_received",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differs")))


def late_events(valid: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Valid swipes received more than ``grace_seconds`` after their window closed."""
    ws = window_floor(F.col("event_ts"))
    end = add_seconds(ws, WINDOW_SECONDS)
    late = F.unix_micros("receivedAt") - F.unix_micros(end)
    return (valid.where(late > F.lit(grace_seconds * 1_000_000))
            .select("eventId", ws.alias("window_start"), "event_ts", "receivedAt",
                    F.floor(late / 1_000_000).cast("long").alias("lateness_s")))


def unknown_doors(valid: DataFrame, doors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Door codes of valid swipes that no door-list row has."""
    known = bounded_broadcast(doors.select(F.col("door_id").alias("door_code")))
    per = (valid.join(known, "door_code", "left_anti")
           .groupBy("door_code").agg(F.count("*").alias("swipes"), F.min("event_ts").alias("first_ts"),
                                     F.max("event_ts").alias("last_ts")))
    cat = bounded_broadcast(catalogue.select(F.col("doorIndexCode").alias("door_code"))
                            .withColumn("in_catalogue", F.lit(True)))
    return (per.join(cat, "door_code", "left")
            .withColumn("in_catalogue", F.coalesce("in_catalogue", F.lit(False))))


def unresolved_persons(valid: DataFrame, persons: DataFrame, doors: DataFrame,
                       event_type: int = ATTENDANCE_EVENT_TYPE) -> DataFrame:
    """Person ids of eligible swipes whose lookup is missing or failed.

    Swipes are counted per person first (a partial aggregate, so a shared card
    collapses map-side), then the small per-person table is joined.
    """
    ev = at_active_doors(valid.where(F.col("eventType") == event_type), doors)
    per = ev.groupBy("personId").agg(F.count("*").alias("swipes"), F.min("event_ts").alias("first_ts"),
                                     F.max("event_ts").alias("last_ts"))
    p = persons.select("personId", "code")
    j = per.join(p, "personId", "left")
    reason = F.when(F.col("code").isNull(), F.lit("missing")).when(F.col("code") != "0", F.lit("error"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("personId", "reason", "swipes", "first_ts", "last_ts"))


def _squash(c):
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def door_catalogue_reconcile(doors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Door-list rows and catalogue rows missing on one side or named differently."""
    d = doors.select("door_id", F.col("doorName").alias("door_name"))
    c = catalogue.select(F.col("doorIndexCode").alias("door_id"), F.col("doorName").alias("catalogue_name"))
    j = d.join(c, "door_id", "full_outer")
    status = (F.when(F.col("catalogue_name").isNull(), F.lit("only_doors"))
              .when(F.col("door_name").isNull(), F.lit("only_catalogue"))
              .when(F.col("door_name") == F.col("catalogue_name"), F.lit(None))
              .when(_squash(F.col("door_name")) == _squash(F.col("catalogue_name")), F.lit("spacing"))
              .otherwise(F.lit("name")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("door_id", "status", "door_name", "catalogue_name"))


def door_dimension(doors: DataFrame, catalogue: DataFrame) -> DataFrame:
    c = catalogue.select(F.col("doorIndexCode").alias("door_id"), "acsDevIndexCode", "regionIndexCode",
                         "doorNo", F.col("doorName").alias("catalogue_name"))
    return doors.join(c, "door_id", "left").select(
        "door_id", "ordinal", "type", "doorName", F.coalesce("indicator", F.lit("")).alias("indicator"),
        (F.col("type") == "Door").alias("active"), "acsDevIndexCode", "regionIndexCode", "doorNo",
        "catalogue_name")


def active_door_list(doors: DataFrame) -> DataFrame:
    return active_doors(doors).select("door_id", "ordinal", "doorName", "indicator")


def code_normalisation(persons: DataFrame) -> DataFrame:
    code = F.coalesce("personCode", F.lit(""))
    return persons.select("personId", code.alias("personCode"), normalise_code(code).alias("employee_no"))


def tumbling_windows(valid: DataFrame) -> DataFrame:
    ws = window_floor(F.col("event_ts"))
    return valid.select("eventId", ws.alias("window_start"), add_seconds(ws, WINDOW_SECONDS).alias("window_end"))


def wall_clock_logtime(valid: DataFrame) -> DataFrame:
    return valid.select("eventId", "eventTime", logtime_text(F.col("wall_clock")).alias("logtime"))


def iso_window_bounds(valid: DataFrame) -> DataFrame:
    ws = valid.select(window_floor(F.col("event_ts")).alias("window_start")).distinct()
    return ws.select("window_start", iso_text(F.col("window_start")).alias("start_text"),
                     iso_text(add_seconds(F.col("window_start"), WINDOW_SECONDS)).alias("end_text"))


# Reference SQL (DuckDB) for the reports above.

TUMBLING_WINDOWS_SQL = "WITH" + _V + """
SELECT eventId, make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000) AS window_start,
       make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000 + 1800000000) AS window_end
FROM valid"""

WALL_CLOCK_LOGTIME_SQL = "WITH" + _V + """
SELECT eventId, eventTime, strftime(wall_clock, '%Y-%m-%d %H:%M:%S') AS logtime FROM valid"""

ISO_WINDOW_BOUNDS_SQL = "WITH" + _V + """
SELECT DISTINCT make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000) AS window_start,
  strftime(make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000) + INTERVAL 8 HOUR,
           '%Y-%m-%dT%H:%M:%S') || '+08:00' AS start_text,
  strftime(make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000) + INTERVAL 510 MINUTE,
           '%Y-%m-%dT%H:%M:%S') || '+08:00' AS end_text
FROM valid"""

LATE_EVENT_REPORT_SQL = "WITH" + _V + """
SELECT eventId, make_timestamp((epoch_us(event_ts) // 1800000000) * 1800000000) AS window_start,
       event_ts, receivedAt,
       (epoch_us(receivedAt) - ((epoch_us(event_ts) // 1800000000) * 1800000000 + 1800000000)) // 1000000
         AS lateness_s
FROM valid
WHERE epoch_us(receivedAt) > (epoch_us(event_ts) // 1800000000) * 1800000000 + 1800000000"""

EVENT_REDELIVERY_DEDUP_SQL = """
SELECT eventId, count(*) AS copies, min(receivedAt) AS first_received, max(receivedAt) AS last_received,
  count(DISTINCT (personId, personName, eventTime, doorIndexCode, eventType, temperatureStatus,
                  maskStatus)::VARCHAR) > 1 AS differs
FROM swipes GROUP BY eventId HAVING count(*) > 1"""

UNKNOWN_DOOR_REPORT_SQL = "WITH" + _V + """
SELECT door_code, count(*) AS swipes, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  door_code IN (SELECT doorIndexCode FROM door_catalogue) AS in_catalogue
FROM valid WHERE door_code NOT IN (SELECT door_id FROM doors) GROUP BY door_code"""

UNRESOLVED_PERSON_REPORT_SQL = "WITH" + _V + """
SELECT v.personId, CASE WHEN p.personId IS NULL THEN 'missing' ELSE 'error' END AS reason,
  count(*) AS swipes, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM valid v LEFT JOIN persons p ON v.personId = p.personId
WHERE v.eventType = 196893 AND v.door_code IN (SELECT door_id FROM doors WHERE type = 'Door')
  AND (p.personId IS NULL OR p.code <> '0')
GROUP BY 1, 2"""

DOOR_CATALOGUE_RECONCILE_SQL = """
SELECT coalesce(d.door_id, c.doorIndexCode) AS door_id,
  CASE WHEN c.doorIndexCode IS NULL THEN 'only_doors' WHEN d.door_id IS NULL THEN 'only_catalogue'
       WHEN regexp_replace(trim(d.doorName), '\\s+', ' ', 'g') = regexp_replace(trim(c.doorName), '\\s+', ' ', 'g')
       THEN 'spacing' ELSE 'name' END AS status,
  d.doorName AS door_name, c.doorName AS catalogue_name
FROM doors d FULL OUTER JOIN door_catalogue c ON d.door_id = c.doorIndexCode
WHERE d.door_id IS NULL OR c.doorIndexCode IS NULL OR d.doorName <> c.doorName"""

DOOR_DIMENSION_SQL = """
SELECT d.door_id, d.ordinal, d.type, d.doorName, coalesce(d.indicator, '') AS indicator,
  d.type = 'Door' AS active, c.acsDevIndexCode, c.regionIndexCode, c.doorNo, c.doorName AS catalogue_name
FROM doors d LEFT JOIN door_catalogue c ON d.door_id = c.doorIndexCode"""

ACTIVE_DOOR_FILTER_SQL = "SELECT door_id, ordinal, doorName, indicator FROM doors WHERE type = 'Door'"

EMPLOYEE_CODE_NORMALISE_SQL = """
SELECT personId, coalesce(personCode, '') AS personCode,
  CASE WHEN starts_with(coalesce(personCode, ''), 'FW') THEN 'FW-' || substr(personCode, 3)
       ELSE coalesce(personCode, '') END AS employee_no
FROM persons"""
