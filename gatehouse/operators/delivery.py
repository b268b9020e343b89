"""Batched delivery to the attendance sink, with retries and per-record isolation.

A *call* carries one batch's records, in order, to a caller-supplied sender.
A rejected call is retried up to ``attempts`` times; if it still fails and
isolation is on, each record is sent alone, once. The outcome of every record
is one ledger row. Sending is a side effect, so callers write the outcomes to
the ledger once and read them back; every later report is a query over it.

Input rows (one per record) carry ``call_id`` (the batch), ``group_id`` (the
unit whose batches go out in order, usually a window), ``batch_no``,
``position`` (1-based send order), the five record fields and a ``context``
string passed to the sender. Rows are shuffled by ``group_id`` and sorted,
so each group's batches are sent in order by one task, and a group stops at
its first outage when ``stop_on_outage`` is set. A task holds one batch, the
rows that Spark hands over at a time, and as many outcomes.

A task that is lost midway runs again. With a ``log`` folder, each task notes what
became of a call as soon as the sink has answered, and the next attempt takes the
answers from there instead of sending again. Only a call that was under way when
the task was lost may go out twice.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gatehouse.config import SEND_ATTEMPTS
from gatehouse.operators.runs import whole_runs

RECORD_FIELDS = ["employee_no", "logtime", "indicator", "location", "remarks"]

# sender(context, records) -> accepted; records are dicts of the five fields.
Sender = Callable[[str, Sequence[dict]], bool]

OUTCOME = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("batch_accepted", T.BooleanType()),
    T.StructField("batch_attempts", T.IntegerType()),
    T.StructField("isolated", T.BooleanType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("status", T.StringType()),
])

CALL_COLUMNS = ["group_id", "call_id", "batch_no", "position", *RECORD_FIELDS, "context"]


class FaultPlanSink:
    """Test sink whose behaviour per window comes from a fault plan.

    ``context`` is the window's fault: 'outage' rejects every call;
    'reject_blank' rejects any call holding a record with a blank
    employee_no; anything else accepts. The decision depends only on the
    call's contents, never on call order.
    """

    def __call__(self, context: str, records: Sequence[dict]) -> bool:
        if context == "outage":
            return False
        if context == "reject_blank":
            return not any((r.get("employee_no") or "") == "" for r in records)
        return True


class SendLog:
    """Answers of the sink to the calls of one partition, kept over attempts in files of the shared ``folder``.

    Every attempt writes a file of its own, one line for each call, and reads those before it.
    Calls are dealt to partitions by their group, so an attempt finds all answers it may need.
    """

    def __init__(self, folder: str, partition: int) -> None:
        path = folder.removeprefix("file://").removeprefix("file:")
        self.files, path = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        own = f"{path}/partition={partition}"
        self.files.create_dir(own, recursive=True)
        self.known: dict[str, dict] = {}
        for file in self.files.get_file_info(fs.FileSelector(own)):
            for line in self.files.open_input_stream(file.path).read().split(b"\n"):
                try:
                    self.known.update([json.loads(line)])
                except ValueError:  # the last line of a lost attempt may be cut
                    continue
        self.lines = self.files.open_output_stream(f"{own}/{uuid.uuid4().hex}", buffer_size=None)

    def note(self, call: str, answer: dict) -> None:
        self.lines.write(json.dumps([call, answer]).encode() + b"\n")
        self.lines.flush()


def _send(sender: Sender, context: str | None, recs: list[dict], attempts: int, isolate: bool, whole_batch: bool,
          retry_delay: float) -> dict:
    """Send one batch and say whether it was accepted whole, after how many tries, and which records were."""
    ok, tries = False, 0
    while whole_batch and tries < attempts and not ok:
        if tries and retry_delay:
            time.sleep(retry_delay)
        tries += 1
        ok = bool(sender(context, recs))
    alone = not ok and (isolate or not whole_batch)
    return {"ok": ok, "tries": tries, "alone": alone,
            "accepted": [bool(sender(context, [r])) for r in recs] if alone else [ok] * len(recs)}


def _statuses(answer: dict, whole_batch: bool) -> list[str]:
    """'sent' or 'rejected' for each record, or 'pending' for all when nothing of a batch got through."""
    accepted = answer["accepted"]
    if whole_batch and not any(accepted):
        return ["pending"] * len(accepted)
    return ["sent" if a else "rejected" for a in accepted]


def deliver(calls: DataFrame, sender: Sender, attempts: int = SEND_ATTEMPTS,
            isolate: bool = True, whole_batch: bool = True, stop_on_outage: bool = True,
            retry_delay: float = 0.0, log: str | None = None, with_calls: bool = False) -> DataFrame:
    """Lazy per-record outcomes of sending ``calls`` (see module docstring).

    ``status`` is 'sent' (delivered, whole or alone), 'rejected' (refused
    alone while others of its batch got through: a dead letter), 'pending'
    (the batch is an outage: nothing got through) or 'undelivered' (not sent
    because an earlier batch of its group was an outage). With
    ``whole_batch=False`` each record is sent alone once and nothing stops.
    Write the result to a ledger once: every action on it sends again, unless ``log`` names a
    folder for its calls, new for every delivery, that all executors share.
    ``with_calls`` adds the record and every further column of ``calls``, as a ledger has them.
    """
    further = [c for c in calls.columns if c not in CALL_COLUMNS] if with_calls else []
    carried = [*RECORD_FIELDS, *further] if with_calls else []
    schema = T.StructType([*OUTCOME, *(calls.schema[c] for c in carried)])
    ordered = (calls.select(*CALL_COLUMNS, *further)
               .repartition("group_id")
               .sortWithinPartitions("group_id", "batch_no", "call_id", "position"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = SendLog(log, TaskContext.get().partitionId()) if log else None
        stopped: tuple = ()  # holds the group whose last call was an outage
        for table in whole_runs(batches, ["group_id", "call_id"]):
            whole, accepted, statuses = [], [], []
            for rows in whole_calls(table.to_batches()):
                group, call, context = rows[0][0], rows[0][1], rows[0][-1]
                if stopped == (group,):
                    answer = {"ok": None, "tries": 0, "alone": False, "accepted": [False] * len(rows)}
                    status = ["undelivered"] * len(rows)
                else:
                    key = json.dumps([group, call])
                    answer = answers.known.get(key) if answers else None
                    if answer is None:
                        recs = [dict(zip(RECORD_FIELDS, r[4:-1], strict=True)) for r in rows]
                        answer = _send(sender, context, recs, attempts, isolate, whole_batch, retry_delay)
                        if answers:
                            answers.note(key, answer)
                    status = _statuses(answer, whole_batch)
                    stopped = (group,) if stop_on_outage and status[0] == "pending" else ()
                whole += [(answer["ok"] if whole_batch else None, answer["tries"], answer["alone"])] * len(rows)
                accepted += answer["accepted"]
                statuses += status
            found = [*zip(*whole, strict=True), accepted, statuses]
            columns = [table[c] for c in OUTCOME.names[:4]] + [pa.array(x, f.type) for x, f in zip(found, outcome, strict=True)]
            yield from pa.table([*columns, *(table[c] for c in carried)], names=schema.names).to_batches()

    outcome = list(to_arrow_schema(OUTCOME))[4:]
    return ordered.mapInArrow(run, schema)


def whole_calls(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of one call at a time, as tuples of ``CALL_COLUMNS``, from sorted batches that may cut a call."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in CALL_COLUMNS), strict=True):
            if held and row[:2] != held[0][:2]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def write_ledger(outcomes: DataFrame, path: str, run_id: str) -> None:
    """Append outcomes, which hold their records, to the ledger at ``path`` once."""
    outcomes.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(path)


def fault_context(df: DataFrame, start_col: str, sink_faults: DataFrame) -> DataFrame:
    """Attach the fault plan's entry for each row's window start text as ``context``."""
    from gatehouse.operators.broadcast import bounded_broadcast
    faults = bounded_broadcast(sink_faults.select(F.col("window_start").alias("_ws"),
                                                  F.col("fault").alias("context")))
    return df.join(faults, F.col(start_col) == F.col("_ws"), "left").drop("_ws")
