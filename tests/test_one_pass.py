"""Sorted rows read in one pass: the same results wherever a batch of rows is cut, and few reads of the swipes."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.dedup import changed_by_late, dedup_swipes
from gatehouse.operators.delivery import FaultPlanSink, deliver
from gatehouse.operators.paging import in_batches, pack_pages
from gatehouse.plans.fate import event_fates
from gatehouse.plans.sync import fresh_calls


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("order", ["desc", "asc"])
def test_repeats_are_found_across_batches(spark, small_batches, order):
    dice = random.Random(5)
    rows = [(w, f"e{i:04}", dice.choice(["", "A", "B"]), dice.randrange(1800)) for w in range(3) for i in range(150)]
    want = set()
    for (_, who), own in groupby(sorted(rows, key=lambda r: (r[0], r[2])), key=lambda r: (r[0], r[2])):
        last = None
        for r in sorted(own, key=lambda r: (-r[3] if order == "desc" else r[3], r[1])):
            if last is None or abs(last - r[3]) >= (300 if who else 1):
                want.add(r)
                last = r[3]
    df = spark.createDataFrame(rows, "window_start long, eventId string, employee_no string, sec long")
    got = dedup_swipes(df, ["window_start"], order=order).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_records_are_packed_like_their_pages(spark, small_batches):
    dice = random.Random(6)
    pages = {w: [dice.randrange(0, 51) for _ in range(12)] for w in range(3)}
    rows = [(w, p, 50 * p + i) for w, sizes in pages.items() for p, n in enumerate(sizes, 1) for i in range(n)]
    df = spark.createDataFrame(rows, "w long, page_no int, seq int").withColumn("window_start", F.timestamp_seconds(F.col("w") * 1800)).drop("w")
    got = in_batches(df).withColumn("w", F.unix_seconds("window_start") / 1800).collect()
    want = set()
    for w, sizes in pages.items():
        for b, (joined, _) in enumerate(pack_pages(range(1, 13), sizes), 1):
            inside = [r for r in rows if r[0] == w and r[1] in joined]
            want |= {(*r, b, i) for i, r in enumerate(inside, 1)}
    assert {(r.w, r.page_no, r.seq, r.batch_no, r.position) for r in got} == want


def test_delivery_hands_on_the_records_it_sent(spark, small_batches):
    calls = spark.createDataFrame(
        [(f"w{i // 20}", f"w{i // 20}#{i // 10}", i // 10, i % 10 + 1, f"E{i}", "t", "IN", "Gate", "", None, f"event{i}") for i in range(60)],
        "group_id string, call_id string, batch_no int, position int, employee_no string, logtime string, indicator string, "
        "location string, remarks string, context string, eventId string")
    got = deliver(calls, FaultPlanSink(), with_calls=True).collect()
    assert {(r.call_id, r.position, r.employee_no, r.eventId, r.status) for r in got} == {
        (f"w{i // 20}#{i // 10}", i % 10 + 1, f"E{i}", f"event{i}", "sent") for i in range(60)}


def test_delivery_plan_reads_the_swipes_twice(spark, tmp_path):
    spark.sql("select 'e' eventId, 'p' personId, 196893 eventType, 1 door_code, timestamp'2026-03-02 01:00:00Z' event_ts, "
              "timestamp_ntz'2026-03-02 09:00:00' wall_clock").write.parquet(f"{tmp_path}/stored-swipes")
    persons = spark.sql("select 'p' personId, 'E1' personCode, 'N' personName, '0' code")
    doors = spark.sql("select 1 door_id, 'Door' type, 'Gate' doorName, 'IN' indicator, 1 ordinal")
    calls = fresh_calls(spark.read.parquet(f"{tmp_path}/stored-swipes"), persons, doors)
    # Once for the records and once to count those of each door chunk.
    assert calls._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2
    assert [(r.employee_no, r.logtime, r.position) for r in calls.collect()] == [("E1", "2026-03-02 09:00:00", 1)]


def test_fates_read_the_ledger_once(spark, tmp_path):
    spark.sql("select timestamp'2026-03-02 01:00:00Z' window_start, 'E1' employee_no, 'b' eventId, 'sent' status, "
              "'2026-03-02 09:02:00' logtime").write.parquet(f"{tmp_path}/ledger")
    events = spark.sql("select *, 'p' personId, 196893 eventType, 1 door_code, cast(null as string) reason from values "
                       "('a', timestamp'2026-03-02 01:00:00Z', timestamp_ntz'2026-03-02 09:00:00'), "
                       "('b', timestamp'2026-03-02 01:02:00Z', timestamp_ntz'2026-03-02 09:02:00') v(eventId, event_ts, wall_clock)")
    persons = spark.sql("select 'p' personId, 'E1' personCode, 'N' personName, '0' code")
    doors = spark.sql("select 1 door_id, 'Door' type, 'Gate' doorName, 'IN' indicator, 1 ordinal")
    found = event_fates(events, spark.read.parquet(f"{tmp_path}/ledger"), persons, doors)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {(r.eventId, r.fate, r.kept_eventId) for r in found.collect()} == {("a", "duplicate", "b"), ("b", "sent", None)}


def test_changes_by_late_rows_are_found_in_one_pass(spark, small_batches):
    dice = random.Random(7)
    rows = [(w, f"e{i:04}", dice.choice(["", "A", "B"]), dice.randrange(1800), dice.random() < 0.2) for w in range(3) for i in range(90)]
    df = spark.createDataFrame(rows, "window_start long, eventId string, employee_no string, sec long, late boolean")
    full, closing = ({r.eventId + str(r.window_start) for r in dedup_swipes(d, ["window_start"]).collect()} for d in (df, df.where("not late")))
    changed = changed_by_late(df, ["window_start"])
    assert changed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    found = {(r.eventId + str(r.window_start), r.added) for r in changed.collect()}
    assert found == {(e, True) for e in full - closing} | {(e, False) for e in closing - full}


def test_records_get_their_texts_after_packing(spark):
    swipes = spark.sql("select 'e' eventId, 'p' personId, 196893 eventType, 1 door_code, timestamp'2026-03-02 01:00:00Z' event_ts, "
                       "timestamp_ntz'2026-03-02 09:00:00' wall_clock")
    persons = spark.sql("select 'p' personId, 'E1' personCode, 'N' personName, '0' code")
    doors = spark.sql("select 1 door_id, 'Door' type, 'Gate' doorName, 'IN' indicator, 1 ordinal")
    calls = fresh_calls(swipes, persons, doors)
    passes = [line for line in calls._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInArrow" in line]
    assert len(passes) == 2 and not any(text in line for line in passes for text in ("location", "logtime", "remarks"))
    assert [(r.location, r.indicator, r.remarks) for r in calls.collect()] == [("Gate", "IN", "")]
