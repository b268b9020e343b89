"""What late swipes change in attendance that was already sent.

A sync reads each window once, when it closes. Swipes that arrive later add records, and since
dedup keeps the newest of a burst, they also take the place of records that were sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import WINDOW_SECONDS
from gatehouse.functions.times import add_seconds, window_floor
from gatehouse.operators.broadcast import bounded_broadcast
from gatehouse.operators.dedup import changed_by_late
from gatehouse.plans.attendance import RECORD_COLUMNS, RECORD_FIELDS, attendance_candidates, finalise


def late_by(grace_seconds: int) -> F.Column:
    """Whether a swipe arrived more than ``grace_seconds`` after its window had closed."""
    return F.col("receivedAt") > add_seconds(window_floor(F.col("event_ts")), WINDOW_SECONDS + grace_seconds)


def in_late_windows(valid: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """The valid swipes of every window that has late ones, with the flag ``late``. ``valid`` is read more than once, so store it first."""
    flagged = valid.withColumn("late", late_by(grace_seconds)).withColumn("_w", window_floor(F.col("event_ts")))
    return flagged.join(bounded_broadcast(flagged.where("late").select("_w").distinct()), "_w", "left_semi").drop("_w")


def corrections(touched: DataFrame, persons: DataFrame, doors: DataFrame) -> DataFrame:
    """Records that only one of two results has: 'missing' in the closing one, or 'superseded' in the full one.

    ``touched`` holds the swipes of the windows with late ones.
    """
    cands = attendance_candidates(touched, persons, doors, extra=["late"]).drop("event_ts", "personId")
    change = F.when(F.col("added"), F.lit("missing")).otherwise(F.lit("superseded")).alias("change")
    return finalise(changed_by_late(cands, ["window_start"])).select("window_start", "eventId", change, *RECORD_FIELDS)


def corrected(closing: DataFrame, changes: DataFrame) -> DataFrame:
    """The closing result with the changes applied to it: the full result."""
    gone = changes.where(F.col("change") == "superseded").select("eventId")
    return (closing.join(gone, "eventId", "left_anti").select(*RECORD_COLUMNS)
            .unionByName(changes.where(F.col("change") == "missing").select(*RECORD_COLUMNS)))
