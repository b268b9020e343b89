"""Dead letters whose employee has become known: completed and sent again.

The sink refuses records without an employee. Once the person lookup knows the card holder, the
record can be completed, unless it now repeats one that the employee already has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import MIN_GAP_SECONDS
from gatehouse.functions.codes import normalise_code
from gatehouse.functions.times import wall_seconds
from gatehouse.operators.dedup import dedup_swipes
from gatehouse.operators.delivery import RECORD_FIELDS, Sender, deliver, fault_context, write_ledger
from gatehouse.operators.lookups import attach_person

SCOPE = ["window_start", "employee_no"]


def completed(ledger: DataFrame, valid: DataFrame, persons: DataFrame, gap: int = MIN_GAP_SECONDS) -> DataFrame:
    """The rejected rows of ``ledger`` with the employee as known now, and their ``status``.

    'unresolved' when the employee is still unknown. The others are taken newest first:
    'duplicate' when less than ``gap`` seconds from a record of the same window and employee that
    the sink has or that is sent here, else 'sent'. The ledger is read more than once, so it has
    to be a stored table.
    """
    sec = wall_seconds(F.col("logtime").cast("timestamp_ntz"))
    dead = ledger.where(F.col("status") == "rejected").drop("employee_no", "status").withColumn("sec", sec)
    found = attach_person(dead.join(valid.select("eventId", "personId"), "eventId"), persons)
    found = found.withColumn("employee_no", normalise_code(F.col("personCode")))
    # Kept records of one employee are far apart, so a window has few of them.
    there = (ledger.where((F.col("status") == "sent") & (F.col("employee_no") != "")).withColumn("sec", sec)
             .groupBy(*SCOPE).agg(F.collect_list("sec").alias("there")))
    near = F.exists("there", lambda s: F.abs(s - F.col("sec")) < gap)
    judged = found.join(there, SCOPE, "left").withColumn("near", F.coalesce(near, F.lit(False)))
    free = judged.where((F.col("employee_no") != "") & ~F.col("near")).select(*SCOPE, "eventId", "sec")
    sent = dedup_swipes(free, ["window_start"], gap).select("eventId", F.lit("sent").alias("again"))
    status = F.when(F.col("employee_no") == "", F.lit("unresolved")).otherwise(F.coalesce("again", F.lit("duplicate")))
    return (judged.join(sent, "eventId", "left").withColumn("status", status)
            .select(*[c for c in ledger.columns]))


def send_completed(repaired: DataFrame, sink_faults: DataFrame, ledger: str, sender: Sender) -> None:
    """Send each completed record alone and add what became of it to the ledger at ``ledger``."""
    outcome = ["batch_accepted", "batch_attempts", "isolated", "accepted", "status", "run_id"]
    calls = repaired.where(F.col("status") == "sent").drop(*outcome).withColumn("call_id", F.concat("call_id", F.lit("#repair")))
    calls = fault_context(calls, "start", sink_faults)
    write_ledger(deliver(calls, sender, whole_batch=False, with_calls=True), ledger, uuid.uuid4().hex)


def left_over(repaired: DataFrame) -> DataFrame:
    """The dead letters that remain: those whose employee is still unknown."""
    return repaired.where(F.col("status") == "unresolved").select("start", "end", "eventId", *RECORD_FIELDS)
