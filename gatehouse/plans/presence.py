"""Who is on site: stays from entries and exits, and a head count for each window.

An entry begins a stay when the employee's swipe before it was an exit, or there was none, and
the first exit after it ends the stay. So starts and ends alternate, and the n-th start belongs
to the n-th end. All swipes of one employee are never sorted together: each half hour is ordered
on its own, and only its last swipe and its counts are carried on to the next one. A card that
many people share therefore makes many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.times import window_floor

SLOT = ["employee_no", "window_start"]


def _running(slots: DataFrame, *columns: str) -> DataFrame:
    """``slots`` with each of ``columns`` replaced by its sum over the employee's earlier slots."""
    before = Window.partitionBy("employee_no").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select(*SLOT, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in columns])


def gate_swipes(cands: DataFrame) -> DataFrame:
    """Swipes of known employees that are entries or exits, with ``begins`` and ``ends`` for those that bound a stay."""
    swipes = cands.where((F.col("employee_no") != "") & F.col("indicator").isin("IN", "OUT")).select(
        *SLOT, "eventId", "event_ts", "indicator")
    last = swipes.groupBy(*SLOT).agg(F.max_by("indicator", F.struct("event_ts", "eventId")).alias("last"))
    carried = last.select(*SLOT, F.lag("last").over(Window.partitionBy("employee_no").orderBy("window_start")).alias("carried"))
    order = Window.partitionBy(*SLOT).orderBy("event_ts", "eventId")
    before = F.coalesce(F.lag("indicator").over(order), F.col("carried"))
    entry = F.col("indicator") == "IN"
    return (swipes.join(carried, SLOT).withColumn("before", before)
            .withColumn("begins", entry & (F.coalesce(F.col("before"), F.lit("OUT")) == "OUT"))
            .withColumn("ends", ~entry & F.coalesce(F.col("before") == "IN", F.lit(False))).drop("carried", "before"))


def stays(gates: DataFrame) -> DataFrame:
    """One row per stay of ``gate_swipes``, which are read twice, so store them first.

    ``entries`` counts the entries of the stay. A stay that has not ended has no exit, and no length.
    """
    def total(flag: str | Column) -> Column:
        return F.count_if(flag)

    counts = _running(gates.groupBy(*SLOT).agg(total("begins").alias("begun"), total("ends").alias("ended"),
                                               total(F.col("indicator") == "IN").alias("entries")), "begun", "ended", "entries")
    order = Window.partitionBy(*SLOT).orderBy("event_ts", "eventId").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (gates.join(counts, SLOT)
                .withColumn("start_no", F.col("begun_before") + total("begins").over(order))
                .withColumn("end_no", F.col("ended_before") + total("ends").over(order))
                .withColumn("so_far", F.col("entries_before") + total(F.col("indicator") == "IN").over(order)))
    # A stay's entries are those before the next stay starts, or before the employee's swipes end.
    starts = numbered.where("begins").select("employee_no", F.col("start_no").alias("n"), F.col("eventId").alias("entry_eventId"),
                                             F.col("event_ts").alias("entered_ts"), F.col("so_far").alias("first"))
    ends = numbered.where("ends").select("employee_no", F.col("end_no").alias("n"), F.col("eventId").alias("exit_eventId"),
                                         F.col("event_ts").alias("left_ts"), F.col("so_far").alias("last"))
    everything = gates.groupBy("employee_no").agg(total(F.col("indicator") == "IN").alias("all"))
    seconds = F.floor((F.unix_micros("left_ts") - F.unix_micros("entered_ts")) / 1_000_000)
    return (starts.join(ends, ["employee_no", "n"], "left").join(everything, "employee_no")
            .select("employee_no", "entry_eventId", "entered_ts", "exit_eventId", "left_ts",
                    (F.coalesce("last", "all") - F.col("first") + 1).alias("entries"), seconds.cast("long").alias("seconds")))


def headcount(found: DataFrame) -> DataFrame:
    """Entered, exited and inside for every window in which one of the stays ``found`` begins or ends."""
    moves = found.select(F.inline(F.array(
        F.struct(window_floor(F.col("entered_ts")).alias("window_start"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(window_floor(F.col("left_ts")).alias("window_start"), F.lit(0).alias("came"), F.lit(1).alias("went")))))
    windows = (moves.where("window_start is not null").groupBy("window_start")
               .agg(F.sum("came").alias("entered"), F.sum("went").alias("exited")))
    # One row for each half hour is left, so the running sum in one task stays small.
    so_far = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return windows.withColumn("inside", F.sum(F.col("entered") - F.col("exited")).over(so_far))
