"""Triage of pending records, on batches made up for the test."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from gatehouse import jobs
from gatehouse.operators.delivery import FaultPlanSink
from gatehouse.plans.resend import pending_triage
from gatehouse.sources.state import listed_records
from gatehouse.sources.tables import SINK_FAULTS, WINDOW_STATES

GOOD = {"employee_no": "E1", "logtime": "2026-03-02 08:00:00", "indicator": "IN", "location": "Gate", "remarks": ""}
BLANK = {"employee_no": "", "logtime": "8 o'clock", "location": None}
START = "2026-03-02T08:00:00+08:00"


def test_triage_settles_batches_of_which_a_record_got_through(spark):
    def state(name, records, start=START, page=2):
        return name, json.dumps({"query": {"start": start}, "page": page, "pending": {"pages": [3, 4], "records": records}}), None

    states = spark.createDataFrame([state("mixed.json", [GOOD, BLANK]), state("refused.json", [BLANK]), state("none.json", [])], WINDOW_STATES)
    faults = spark.createDataFrame([(START, "reject_blank")], SINK_FAULTS)
    for force, settled in ((False, {"mixed.json"}), (True, {"mixed.json", "refused.json"})):
        out = tempfile.mkdtemp(prefix="gatehouse-triage-")
        found = {(r.file_name, r.position): (r.issues, r.accepted) for r in pending_triage(spark, states, faults, FaultPlanSink(), out, force).collect()}
        bad = ["empty employee_no", "bad logtime", "empty location"]
        assert found == {("mixed.json", 1): ([], True), ("mixed.json", 2): (bad, False), ("refused.json", 1): (bad, False)}
        after = {r.file_name: json.loads(r.content) for r in spark.read.parquet(f"{out}/states").collect()}
        assert set(after) == settled and all(doc["page"] == 4 and not doc.get("pending") for doc in after.values())
        assert spark.read.json(f"{out}/dead_letters/*").count() == 2


def test_triage_of_bare_lists(spark, root):
    folder = tempfile.mkdtemp(prefix="gatehouse-lists-")
    for name, text in {"a.json": json.dumps([GOOD, BLANK], indent=1), "cut.json": "[{", "object.json": "{}", "empty.json": "[]"}.items():
        Path(folder, name).write_text(text)
    found = jobs.pending_triage(spark, f"{root}/sf0.001", send=True, lists=folder).collect()
    assert sorted((r.file_name, r.position, len(r.issues), r.accepted) for r in found) == [("a.json", 1, 0, True), ("a.json", 2, 3, True)]
    assert listed_records(spark.createDataFrame([("x.json", None)], "file_name string, content string")).count() == 1
