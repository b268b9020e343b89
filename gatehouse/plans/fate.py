"""What became of every event, from quarantine to delivery.

When somebody misses an attendance record, this table says why: the swipe was not valid, was of
another kind, stood too close to another one (and to which), or what the sink did with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE, MIN_GAP_SECONDS
from gatehouse.functions.codes import normalise_code
from gatehouse.functions.times import wall_seconds, window_floor
from gatehouse.operators.dedup import with_keeper
from gatehouse.operators.ingest import VALID_COLUMNS, with_validation
from gatehouse.operators.lookups import active_doors, attach_door, attach_person


def one_row_per_event(swipes: DataFrame) -> DataFrame:
    """Every event id once: its valid row that was received first, or an invalid one with its ``reason``."""
    order = Window.partitionBy(F.xxhash64("eventId"), "eventId").orderBy(
        F.col("reason").isNotNull(), "receivedAt", "eventTime", "doorIndexCode", "personName", "eventType",
        "temperatureStatus", "maskStatus")
    return (with_validation(swipes.repartition("eventId")).withColumn("_n", F.row_number().over(order)).where("_n = 1")
            .select(*VALID_COLUMNS, "reason"))


def event_fates(events: DataFrame, ledger: DataFrame, persons: DataFrame, doors: DataFrame,
                gap: int = MIN_GAP_SECONDS) -> DataFrame:
    """``eventId``, ``window_start``, ``fate`` and, for a duplicate, the ``kept_eventId`` it repeats.

    ``events`` has one row per event id; ``ledger`` has the delivery status of every record that
    dedup kept of them. Events are read more than once, so store them first.
    """
    active = active_doors(doors).withColumn("doorName", F.lit("active"))
    rows = attach_person(attach_door(events, active), persons).select(
        "eventId", "reason", "eventType", (F.col("location") == "active").alias("active"),
        F.when(F.col("reason").isNull(), window_floor(F.col("event_ts"))).alias("window_start"),
        normalise_code(F.col("personCode")).alias("employee_no"), wall_seconds(F.col("wall_clock")).alias("sec"))
    early = (F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
             .when(~F.coalesce(F.col("eventType") == ATTENDANCE_EVENT_TYPE, F.lit(False)), F.lit("other_type"))
             .when(~F.col("active"), F.lit("inactive_door")))
    rows = rows.withColumn("early", early)
    kept = ledger.select("window_start", "employee_no", "eventId", "status", wall_seconds(F.col("logtime").cast("timestamp_ntz")).alias("sec"))
    judged = with_keeper(rows.where("early is null").select("eventId", "window_start", "employee_no", "sec"), kept, ["window_start"], gap)
    own = F.col("keeper.eventId") == F.col("eventId")
    sent = judged.select("eventId", "window_start", F.when(own, F.col("keeper.status")).otherwise("duplicate").alias("fate"),
                         F.when(~own, F.col("keeper.eventId")).alias("kept_eventId"))
    return (rows.where("early is not null")
            .select("eventId", "window_start", F.col("early").alias("fate"), F.lit(None).cast("string").alias("kept_eventId"))
            .unionByName(sent))
