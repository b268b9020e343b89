"""Delivery, resuming and the scheduler tick on small inputs built here.

All people, doors, swipes and saved states below are made up for the tests.
"""

from __future__ import annotations

import json
import tempfile
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.operators.ingest import valid_swipes
from gatehouse.operators.paging import page_batches
from gatehouse.plans import sync
from gatehouse.sources.tables import DOORS, FAILED_WINDOWS, PERSONS, SINK_FAULTS, SWIPES, WINDOW_STATES

T = 196893
START, END = "2026-03-02T08:00:00+08:00", "2026-03-02T08:30:00+08:00"


def _tables(spark, swipes, states=(), failed=()):
    """Tables with one door and person ``Pn`` (employee ``En``) for each swipe ``(n, time)``."""
    arrived = datetime(2026, 3, 3)
    return SimpleNamespace(
        swipes=spark.createDataFrame([(f"e{n}", f"P{n}", None, time, "1", T, -1, -1, arrived) for n, time in swipes], SWIPES),
        persons=spark.createDataFrame([(f"P{n}", f"E{n}", None, "0", "", arrived) for n, _ in swipes], PERSONS),
        doors=spark.createDataFrame([(1, "Door", "Gate", "IN", 1)], DOORS),
        sink_faults=spark.createDataFrame([], SINK_FAULTS),
        failed_windows=spark.createDataFrame(list(failed), FAILED_WINDOWS),
        window_states=spark.createDataFrame(list(states), WINDOW_STATES))


def _state(name, pending, page=1, start=START, doors=("1",)):
    records = [dict.fromkeys(("logtime", "indicator", "location", "remarks"), "") | {"employee_no": p} for p in pending]
    query = {"start": start, "end": END, "doors": list(doors), "event_type": T}
    return f"{name}.json", json.dumps({"query": query, "page": page, "pending": {"pages": [], "records": records}}), None


def _full_window(spark, states):
    """60 people in one window: a page of 50 and one of 10."""
    t = _tables(spark, [(n, f"2026-03-02T08:{n // 3:02}:{n % 3:02}+08:00") for n in range(60)], states)
    calls = sync.pending_first(valid_swipes(t.swipes), t.persons, t.doors, t.window_states).collect()
    return (sorted(r.employee_no for r in calls if r.phase == "pending"),
            [r.eventId for r in calls if r.phase == "fresh"])


def test_resume_keeps_pending_records_of_every_document(spark):
    pending, fresh = _full_window(spark, [
        _state("a", ["A1", "A2"]), _state("b", ["B1", "B2", "B3"], doors=["9"]), _state("c", ["C1"], start=None)])
    assert pending == ["A1", "A2", "B1", "B2", "B3", "C1"]
    assert len(fresh) == 10 and len(set(fresh)) == 10


def test_resume_stores_only_the_swipes_of_saved_windows(spark):
    t = _tables(spark, [(1, "2026-03-02T08:05:00+08:00"), (2, "2026-03-02T09:05:00+08:00")], [_state("a", [], page=0)])
    out = f"{tempfile.mkdtemp()}/swipes"
    calls = sync.pending_first(valid_swipes(t.swipes), t.persons, t.doors, t.window_states, out=out)
    assert [r.eventId for r in spark.read.parquet(out).collect()] == ["e1"] == [r.eventId for r in calls.collect()]


def test_resume_starts_over_when_the_doors_have_changed(spark):
    pending, fresh = _full_window(spark, [_state("b", ["B1"], doors=["9"])])
    assert pending == ["B1"]
    assert len(set(fresh)) == len(fresh) == 60


def test_tick_resends_queued_windows_and_totals_the_day(spark):
    out = tempfile.mkdtemp(prefix="gatehouse-tick-")
    nine = ("2026-03-02T09:00:00+08:00", "2026-03-02T09:30:00+08:00")
    t = _tables(spark, [(1, "2026-03-02T08:05:00+08:00"), (2, "2026-03-02T09:05:00+08:00"),
                        (3, "2026-03-02T10:05:00+08:00"), (4, "2026-03-02T23:35:00+08:00")],
                failed=[(START, END, 2), (*nine, 2)])

    def refuses_e2(context, records):
        return all(r["employee_no"] != "E2" for r in records)

    def tick(now):
        report = sync.tick(spark, t, valid_swipes(t.swipes), now, out, sender=refuses_e2)
        return {(r.kind, r.window, r.value) for r in report.collect()}

    retried = {("retry_recovered", None, 1), ("retry_queued", None, 1)}
    assert tick("2026-03-02T10:30:00+08:00") == {("window", "2026-03-02T10:00:00+08:00", 1), *retried}
    assert tick("2026-03-03T00:00:00+08:00") == {("window", "2026-03-02T23:30:00+08:00", 1), *retried,
                                                 ("day_total", "2026-03-02", 3)}
    assert [tuple(r) for r in spark.read.parquet(f"{out}/failed_windows").collect()] == [(*nine, 3)]


def test_batches_of_windows_within_a_repeated_local_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    hours = [1793509200, 1793512800]  # 01:00 in New York, before and after the clocks go back
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.createDataFrame([(h, 1, 7) for h in hours], "s long, page_no int, survivors int")
        got = page_batches(pages.withColumn("window_start", F.timestamp_seconds("s"))) \
            .select(F.unix_seconds("window_start"), "batch_no", "pages", "records").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, got)) == [(h, 1, [1], 7) for h in hours]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_every_record_is_in_the_ledger_once(spark, root, folder):
    path = f"{root}/{folder}"
    want = sorted(r.eventId for r in jobs.attendance_records(spark, path).select("eventId").collect())
    assert sorted(r.eventId for r in jobs.attendance_delivery(spark, path).select("eventId").collect()) == want
