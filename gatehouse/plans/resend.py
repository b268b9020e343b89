"""Resending saved pending batches, and the reports over its ledger.

One run sends every pending batch as one call (three attempts), isolates the
records of a failed batch one by one, writes one ledger row per record, and
from that ledger answers: did each batch go through, which records were
rejected alone, what is each batch's verdict, what goes to the dead-letter
store, how far each window's progress moves, and which windows are outages.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import SEND_ATTEMPTS
from gatehouse.operators.delivery import Sender, deliver, fault_context, write_ledger
from gatehouse.plans.state import record_issues
from gatehouse.sources.state import RECORD, pending_batches, pending_records, state_table

FIELDS = [f.name for f in RECORD.fields]


def pending_calls(states: DataFrame, sink_faults: DataFrame, require_query: bool = True) -> DataFrame:
    """One call row per pending record; a document's batch is one call."""
    recs = pending_records(pending_batches(states, require_query))
    calls = recs.select(F.col("file_name").alias("group_id"), F.col("file_name").alias("call_id"),
                        F.lit(1).alias("batch_no"), "position", *FIELDS,
                        "file_name", "start", "end", "page", "pages", "has_query")
    return fault_context(calls, "start", sink_faults)


def resend_pending(spark: SparkSession, states: DataFrame, sink_faults: DataFrame, ledger: str,
                   sender: Sender, attempts: int = SEND_ATTEMPTS) -> DataFrame:
    """Send every pending batch once, write the ledger, return it read back."""
    calls = pending_calls(states, sink_faults)
    outcomes = deliver(calls, sender, attempts=attempts, with_calls=True)
    write_ledger(outcomes, ledger, uuid.uuid4().hex)
    return spark.read.parquet(ledger)


def batched_delivery(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy(F.col("call_id").alias("file_name"))
            .agg(F.bool_and("batch_accepted").alias("accepted"),
                 F.max("batch_attempts").cast("int").alias("attempts")))


def poison_isolation(ledger: DataFrame) -> DataFrame:
    return (ledger.where(~F.col("batch_accepted"))
            .select(F.col("call_id").alias("file_name"), "position", "employee_no", "accepted"))


def batch_verdict(ledger: DataFrame) -> DataFrame:
    v = ledger.groupBy(F.col("call_id").alias("file_name")).agg(
        F.first("start").alias("start"),
        F.bool_and("batch_accepted").alias("_ok"),
        F.count("*").cast("int").alias("records"),
        F.count_if("accepted").cast("int").alias("accepted"))
    verdict = (F.when(F.col("_ok"), F.lit("sent"))
               .when(F.col("accepted") > 0, F.lit("isolated")).otherwise(F.lit("outage")))
    return v.select("file_name", "start", verdict.alias("verdict"), "records",
                    F.when(F.col("_ok"), F.col("records")).otherwise(F.col("accepted")).alias("accepted"))


def dead_letters(ledger: DataFrame) -> DataFrame:
    """Records rejected alone in a batch where others got through."""
    return ledger.where(F.col("status") == "rejected").select(
        F.concat_ws(" → ", "start", "end").alias("window"),
        F.struct(*[F.col(f) for f in FIELDS]).alias("record"))


def append_dead_letters(spark: SparkSession, letters: DataFrame, folder: str) -> DataFrame:
    """Append dead letters as JSON lines to ``folder``; return the folder read back."""
    letters.write.mode("append").json(folder)
    schema = "window string, record struct<employee_no:string,logtime:string,indicator:string," \
             "location:string,remarks:string>"
    return spark.read.schema(schema).json(folder)


def delivery_progress(states: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Settled page per usable document after its resend; never backwards."""
    s = state_table(states)
    j = s.join(verdicts.select("file_name", "verdict"), "file_name", "left")
    settled = F.col("verdict").isin("sent", "isolated")
    top = F.coalesce(F.array_max("pending_pages"), F.col("page"))
    new_page = F.when(settled, F.greatest("page", top)).otherwise(F.col("page"))
    return j.select("file_name", "page", "verdict", new_page.cast("int").alias("new_page"),
                    F.coalesce(F.col("verdict") != "outage", F.lit(True)).alias("done"),
                    "start", "end", "doors", "event_type", "records", "pending_pages", "modified_at")


def settled_states(progress: DataFrame) -> DataFrame:
    """State documents after settlement: settled batches cleared, others kept."""
    settled = F.col("verdict").isin("sent", "isolated")
    query = F.struct("start", "end", "doors", "event_type")
    pending = F.when(settled | F.col("verdict").isNull() & (F.size("records") == 0), F.lit(None)) \
        .otherwise(F.struct(F.col("pending_pages").alias("pages"), F.col("records").alias("records")))
    doc = F.struct(query.alias("query"), F.col("new_page").alias("page"), pending.alias("pending"))
    return progress.select("file_name", F.to_json(doc).alias("content"),
                           F.current_timestamp().alias("modified_at"))


def outage_windows(verdicts: DataFrame, states: DataFrame) -> DataFrame:
    s = state_table(states).select("file_name", "start", "end")
    return (verdicts.where(F.col("verdict") == "outage").select("file_name")
            .join(s, "file_name").select("start", "end").distinct())


def pending_triage(spark: SparkSession, states: DataFrame, sink_faults: DataFrame,
                   sender: Sender | None = None, out: str | None = None, force: bool = False,
                   settle: bool = True) -> DataFrame:
    """Issues of every stuck record; with a ``sender``, resend each alone and settle.

    Documents without a query have no fault entry. With a ``sender``, which needs ``out``,
    rejected records are written under ``out/dead_letters/triage-<time>`` and
    each batch whose records were not all rejected (or every batch, with
    ``force``) is settled: page advanced to its largest pending page, pending
    cleared; the settled documents are written to ``out/states``, but for ``settle=False``.
    """
    calls = pending_calls(states, sink_faults, require_query=False)
    issues = record_issues(F.col("employee_no"), F.col("logtime"), F.col("location")).alias("issues")
    if sender is None:
        return calls.select("file_name", "position", issues, F.lit(None).cast("boolean").alias("accepted"))
    if out is None:
        raise ValueError("sending needs an output folder for the ledger")
    outcomes = deliver(calls, sender, whole_batch=False, isolate=True, with_calls=True,
                       stop_on_outage=False)
    write_ledger(outcomes, f"{out}/ledger", uuid.uuid4().hex)
    ledger = spark.read.parquet(f"{out}/ledger")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    (ledger.where(~F.col("accepted")).select(*FIELDS, "file_name", "position")
     .write.mode("overwrite").json(f"{out}/dead_letters/triage-{stamp}"))
    if settle:
        _settle(states, ledger, out, force)
    return ledger.select("file_name", "position",
                         record_issues(F.col("employee_no"), F.col("logtime"), F.col("location")).alias("issues"),
                         "accepted")


def _settle(states: DataFrame, ledger: DataFrame, out: str, force: bool) -> None:
    per = ledger.groupBy("file_name").agg(F.count_if("accepted").alias("_ok"))
    keep = per.where((F.col("_ok") == 0) & F.lit(not force)).select("file_name")
    docs = pending_batches(states, require_query=False)
    settled = docs.join(keep, "file_name", "left_anti")
    query = F.when(F.col("has_query"), F.struct("start", "end", "doors", "event_type"))
    doc = F.struct(query.alias("query"),
                   F.greatest("page", F.array_max("pending_pages")).alias("page"),
                   F.lit(None).cast("struct<pages:array<int>>").alias("pending"))
    settled.select("file_name", F.to_json(doc).alias("content"),
                   F.current_timestamp().alias("modified_at")).write.mode("overwrite").parquet(f"{out}/states")


def triage_summary(triage: DataFrame) -> DataFrame:
    suspicious = F.size("issues") > 0
    return triage.groupBy("file_name").agg(
        F.count("*").cast("int").alias("total"),
        F.count_if(suspicious).cast("int").alias("suspicious"),
        F.count_if(~F.coalesce(F.col("accepted"), F.lit(False))).cast("int").alias("rejected"),
        F.array_sort(F.collect_list(F.when(suspicious, F.col("position")))).alias("flagged"))
