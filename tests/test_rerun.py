"""Windows run again from saved progress, on people, swipes and outages made up for the tests."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from gatehouse.operators.delivery import FaultPlanSink
from gatehouse.operators.ingest import valid_swipes
from gatehouse.plans import sync
from gatehouse.plans.rerun import rerun_windows, saved_windows, windows_between
from gatehouse.sources.versions import VersionedTables
from tests.test_sync import END, START, _state, _tables


def test_windows_between(spark):
    def starts(*bounds):
        return [r.s for r in windows_between(spark, *bounds).select(F.date_format("window_start", "HH:mm").alias("s")).collect()]

    assert starts("2026-03-02T08:10:00+08:00") == ["00:00"]
    assert starts(START, "2026-03-02T09:30:00+08:00") == ["00:00", "00:30", "01:00"]
    assert starts(START, "2026-03-01T09:30:00+08:00") == []


def test_a_stopped_window_goes_on_where_it_stopped(spark):
    """250 people in one window, five pages; at first the sink refuses all records of pages 3 and 4."""
    people = [(n, f"2026-03-02T08:{n // 10:02}:{n % 10:02}+08:00") for n in range(250)]
    other = _state("other", ["O1"], start="2026-03-05T08:00:00+08:00")
    t = _tables(spark, people, [_state("old", ["A1"], page=0, doors=["9"]), other])
    t.sync_states = t.window_states
    valid = valid_swipes(t.swipes).cache()
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="gatehouse-rerun-"))
    window = windows_between(spark, START)

    def run(down, **options):
        def sender(context, records):
            return not any(int(r["employee_no"][1:]) in down for r in records)

        out = tempfile.mkdtemp(prefix="gatehouse-rerun-")
        result = rerun_windows(spark, t, valid, out, store, window, sender=sender, **options).collect()
        ledger = spark.read.parquet(f"{out}/ledger").where("status = 'sent'")
        states = {r.file_name: json.loads(r.content) for r in store.read("states", t.sync_states).collect()}
        return [tuple(r) for r in result], {r.employee_no for r in ledger.collect()}, states

    # The newest swipes come first: page 1 holds people 249 to 200.
    result, sent, states = run(range(50, 150))
    assert result == [(START, END, "stopped", 101, 0, 150)]
    assert "A1" in sent and "old.json" not in states and states.pop("other.json")["pending"]
    (document,) = states.values()
    assert document["query"] == {"start": START, "end": END, "doors": ["1"], "event_type": 196893}
    assert document["page"] == 2 and document["pending"]["pages"] == [3, 4]
    assert [r["employee_no"] for r in document["pending"]["records"]] == [f"E{n}" for n in range(149, 49, -1)]
    left = {f"E{n}" for n in range(250)} - sent

    nothing, none, same = run(range(250))
    assert nothing[0][2:4] == ("stopped", 0) and not none
    assert document in same.values()
    result, rest, states = run(())
    assert result == [(START, END, "complete", len(left), 0, 0)] and rest == left and list(states) == ["other.json"]
    result, again, _ = run((), reset=True)
    assert result == [(START, END, "complete", 250, 0, 0)] and len(again) == 250
    assert store.read("failed_windows", t.failed_windows).count() == 0


def test_reset_forgets_the_pending_batch(spark):
    t = _tables(spark, [(1, "2026-03-02T08:05:00+08:00")], [_state("a", ["A1"], page=4)])
    t.sync_states = t.window_states
    for reset, want in ((False, 1), (True, 1)):
        out = tempfile.mkdtemp(prefix="gatehouse-rerun-")
        windows = saved_windows(t.window_states)
        found = rerun_windows(spark, t, valid_swipes(t.swipes), out, VersionedTables(spark, f"{out}/store"), windows, FaultPlanSink(), reset).collect()
        assert [r.sent for r in found] == [want]
        assert {r.employee_no for r in spark.read.parquet(f"{out}/ledger").collect()} == ({"E1"} if reset else {"A1"})


def test_only_one_group_is_sent(spark):
    """Every third of 120 people is a foreign worker, so pages of one window share a batch."""
    t = _tables(spark, [(n, f"2026-03-02T08:{n // 10:02}:{n % 10:02}+08:00") for n in range(120)])
    t.persons = t.persons.withColumn("personCode", F.when(F.substring("personId", 2, 9).cast("int") % 3 == 0, F.concat(F.lit("FW"), "personId"))
                                     .otherwise(F.col("personCode")))
    calls = sync.fresh_calls(valid_swipes(t.swipes), t.persons, t.doors, group="FW-").collect()
    assert sorted(r.employee_no for r in calls) == sorted(f"FW-P{n}" for n in range(0, 120, 3))
    assert {r.batch_no for r in calls} == {1}
