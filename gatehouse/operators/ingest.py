"""Swipe validation, quarantine and redelivery de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import SITE_OFFSET, SITE_OFFSET_SECONDS
from gatehouse.functions.codes import door_code
from gatehouse.functions.times import event_instant, local_date, written_clock

# Columns of a landed clean event.
INGEST_COLUMNS = ["eventId", "personId", "personName", "door_code", "eventType",
                  "temperatureStatus", "maskStatus", "event_ts", "wall_clock", "event_date",
                  "receivedAt"]

# Valid swipes also keep the raw text of the time and door for search and export.
VALID_COLUMNS = [*INGEST_COLUMNS, "eventTime", "doorIndexCode"]

QUARANTINE_COLUMNS = ["eventId", "reason", "personId", "eventTime", "doorIndexCode", "receivedAt"]


def with_validation(raw: DataFrame, default_offset: str = SITE_OFFSET,
                    offset_seconds: int = SITE_OFFSET_SECONDS) -> DataFrame:
    """Raw swipes plus typed columns and ``reason``, the first failed check.

    ``reason`` is null for a valid row, else 'no_person' (null personId),
    'bad_door' (door code not a sign and digits fitting an int) or 'bad_time'
    (event time missing, of another shape, or not a real calendar time).
    """
    # Columns of a generator are computed once for each row. Spark would copy plain expressions
    # into every filter and column that uses them.
    parsed = F.struct(door_code(F.col("doorIndexCode")).alias("door_code"),
                      event_instant(F.col("eventTime"), default_offset).alias("event_ts"))
    return (raw.select("*", F.inline(F.array(parsed)))
            .withColumn("wall_clock", F.when(F.col("event_ts").isNotNull(), written_clock(F.col("eventTime"))))
            .withColumn("event_date", local_date(F.col("event_ts"), offset_seconds))
            .withColumn("reason",
                        F.when(F.col("personId").isNull(), F.lit("no_person"))
                        .when(F.col("door_code").isNull(), F.lit("bad_door"))
                        .when(F.col("event_ts").isNull(), F.lit("bad_time"))))


def quarantined(validated: DataFrame) -> DataFrame:
    """Every invalid row, repeated rows included, with its reason."""
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def first_received(validated: DataFrame) -> DataFrame:
    """One row per eventId among valid rows: the copy received first.

    A ``row_number() = 1`` filter lets Spark run a partial per-key limit before
    the shuffle on eventId, so redelivered copies are dropped map-side where
    they meet. A hash leads the sort: ids share long beginnings, and numbers are
    compared much faster than such text.
    """
    order = Window.partitionBy(F.xxhash64("eventId"), "eventId").orderBy(
        "receivedAt", "eventTime", "doorIndexCode", "personName", "eventType",
        "temperatureStatus", "maskStatus")
    return (validated.where(F.col("reason").isNull())
            .withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1)
            .select(*VALID_COLUMNS))


def valid_swipes(raw: DataFrame) -> DataFrame:
    """Valid, de-duplicated, typed swipes (the input of every later job).

    Raw rows are shuffled by ``eventId`` before validation: the
    first-received pick needs that shuffle anyway (the window below reuses
    its partitioning), raw rows are narrower than validated ones, and the
    regular-expression checks then run in every reduce task rather than in
    however few tasks the scan has.
    """
    return first_received(with_validation(raw.repartition("eventId")))


def land_valid_swipes(valid: DataFrame, path: str) -> None:
    """Write clean events as a table partitioned by local event date."""
    valid.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def land_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)


# Reference SQL (DuckDB) for valid swipes: the same validity rules and the
# earliest-received copy per eventId. The other reference SQL statements start from it.
VALID_SWIPES_CTE = r"""
swipe_parts AS (
  SELECT s.*,
    regexp_full_match(coalesce(eventTime, ''),
      '(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?') AS shaped,
    regexp_extract(coalesce(eventTime, ''),
      '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['y', 'mo', 'd', 'h', 'mi', 'se', 'fr', 'off']) AS g,
    trim(coalesce(doorIndexCode, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS door_text
  FROM swipes s
),
swipe_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(door_text, '[+-]?\d+') THEN try_cast(door_text AS INTEGER) END AS door_code,
    CASE WHEN shaped AND g.h::INT < 24 AND g.mi::INT < 60 AND coalesce(nullif(g.se, ''), '0')::INT < 60
              AND (g.off IN ('', 'Z') OR substr(g.off, 2, 2)::INT * 60 + substr(g.off, 5, 2)::INT <= 1080)
         THEN try_cast(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':'
                       || coalesce(nullif(g.se, ''), '00') AS TIMESTAMP) END AS wall_clock,
    CASE WHEN g.off = '' THEN 28800 WHEN g.off = 'Z' THEN 0
         ELSE (CASE WHEN substr(g.off, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (substr(g.off, 2, 2)::INT * 3600 + substr(g.off, 5, 2)::INT * 60) END AS off_s,
    CASE WHEN g.fr = '' THEN 0 ELSE rpad(substr(g.fr, 2, 6), 6, '0')::BIGINT END AS frac_us
  FROM swipe_parts
),
swipe_checked AS (
  SELECT *,
    make_timestamp(epoch_us(wall_clock) + frac_us - off_s * 1000000::BIGINT) AS event_ts,
    CASE WHEN personId IS NULL THEN 'no_person'
         WHEN door_code IS NULL THEN 'bad_door'
         WHEN wall_clock IS NULL THEN 'bad_time' END AS reason
  FROM swipe_typed
),
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(event_ts + INTERVAL 8 HOUR AS DATE) AS event_date,
      row_number() OVER (PARTITION BY eventId ORDER BY receivedAt) AS rn
    FROM swipe_checked WHERE reason IS NULL) WHERE rn = 1
)"""

SWIPE_INGEST_SQL = "WITH" + VALID_SWIPES_CTE + """
SELECT eventId, personId, personName, door_code, eventType, temperatureStatus, maskStatus,
       event_ts, wall_clock, event_date, receivedAt FROM valid"""

SWIPE_QUARANTINE_SQL = "WITH" + VALID_SWIPES_CTE + """
SELECT eventId, reason, personId, eventTime, doorIndexCode, receivedAt
FROM swipe_checked WHERE reason IS NOT NULL"""
