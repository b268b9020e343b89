"""Hand-built cases for the operators: dedup, code rewrite, packing, delivery,
validation, search and record checks. All names, codes and times are made up
for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions.codes import normalise_code
from gatehouse.operators import dedup
from gatehouse.operators.dedup import dedup_swipes
from gatehouse.operators.delivery import CALL_COLUMNS, FaultPlanSink, deliver, whole_calls
from gatehouse.operators.ingest import valid_swipes, with_validation
from gatehouse.operators.paging import pack_pages
from gatehouse.plans.state import record_issues
from gatehouse.sources.tables import SWIPES
from tests import brute

W = datetime(2026, 1, 1, 0, 0)


def _rows(spark, items):
    """items: (eventId, employee, 'HH:MM:SS', door) -> dedup input rows in one window."""
    data = []
    for eid, emp, hms, door in items:
        h, m, s = (int(x) for x in hms.split(":"))
        sec = int((datetime(2026, 1, 1, h, m, s) - datetime(1970, 1, 1)).total_seconds())
        data.append((W, eid, emp, sec, f"2026-01-01 {hms}", door, door, ""))
    return spark.createDataFrame(
        data, "window_start timestamp, eventId string, employee_no string, sec long, logtime string, "
              "indicator string, location string, remarks string")


def _passes(order, *swipes, kept):
    """A case from swipes 'employee HH:MM:SS', numbered from 1, and the numbers of those that stay."""
    return order, [(str(i), s[:-9], s[-8:], "IN") for i, s in enumerate(swipes, 1)], {str(k) for k in kept}


CASES = [
    # A chain of short steps: each is measured from the last one that stayed.
    _passes("asc", "K7 13:31:10", "K7 13:34:10", "K7 13:37:10", "K7 13:40:10", "K7 13:43:10", kept=[1, 3, 5]),
    _passes("desc", "K7 13:31:10", "K7 13:34:10", "K7 13:37:10", "K7 13:40:10", kept=[4, 2]),
    # Exactly at the gap, one second inside it, and both directions disagreeing.
    _passes("asc", "M2 21:02:03", "M2 21:07:03", "M2 21:12:02", kept=[1, 2]),
    _passes("desc", "M2 21:02:03", "M2 21:07:03", "M2 21:12:02", kept=[3, 1]),
    # Interleaved employees do not shield each other.
    _passes("asc", "R 17:00:01", "S 17:01:01", "R 17:02:01", "S 17:06:00", "R 17:05:01", "S 17:06:01", kept=[1, 2, 5, 6]),
    # Unknown people: one a second, however many doors.
    _passes("desc", " 09:15:20", " 09:15:20", " 09:15:21", " 09:15:20", kept=[1, 3]),
]


@pytest.mark.parametrize("order,items,kept", CASES)
def test_dedup_cases(spark, order, items, kept):
    out = dedup_swipes(_rows(spark, items), ["window_start"], order=order)
    assert {r.eventId for r in out.collect()} == kept


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", ""]), st.integers(0, 4000)), min_size=1, max_size=60),
       st.sampled_from(["asc", "desc"]))
def test_range_pieces_match_row_by_row_scan(spark, swipes, order):
    import pandas as pd
    rows = [(f"{i:04d}", emp, t) for i, (emp, t) in enumerate(swipes)]
    df = spark.createDataFrame([(e, emp, t, "", "", "", "") for e, emp, t in rows],
                               "eventId string, employee_no string, sec long, logtime string, "
                               "indicator string, location string, remarks string")
    got = {r.eventId for r in dedup_swipes(df, [], order=order, split_pieces=True).collect()}
    want = brute.dedup(pd.DataFrame(rows, columns=["eventId", "employee_no", "sec"]), scope=(), order=order)
    assert got == want


@pytest.mark.parametrize("raw,expected", [("FWX1", "FW-X1"), ("FW", "FW-"), ("E1", "E1"), ("", ""),
                                          ("fwX1", "fwX1"), ("FW-1", "FW--1"), (" FWX1", " FWX1")])
def test_code_rewrite(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "c string").select(normalise_code(F.col("c"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("survivors,batches", [
    ([50, 50, 50, 50], [([1, 2], 100), ([3, 4], 100)]),
    ([40, 40, 40], [([1, 2], 80), ([3], 40)]),
    ([50, 50, 0, 10], [([1, 2], 100), ([3, 4], 10)]),
    ([0, 0], []),
    ([30, 0, 50, 50], [([1, 2, 3], 80), ([4], 50)]),
])
def test_page_packing(survivors, batches):
    assert pack_pages(list(range(1, len(survivors) + 1)), survivors) == batches


def _calls(spark, batches):
    data = []
    for call, (fault, emps) in enumerate(batches, start=1):
        for pos, emp in enumerate(emps, start=1):
            data.append(("w", f"w#{call}", call, pos, emp, "2026-01-01 08:00:00", "IN", "Gate", "", fault))
    return spark.createDataFrame(data, "group_id string, call_id string, batch_no int, position int, "
                                       "employee_no string, logtime string, indicator string, "
                                       "location string, remarks string, context string")


def test_calls_that_are_cut_between_batches_stay_whole():
    rows = [("w", f"w#{call}", call, position, "E1", "", "", "", "", None) for call in (1, 2, 3) for position in (1, 2, 3)]
    table = pa.table([pa.array(c) for c in zip(*rows, strict=True)], CALL_COLUMNS)
    assert list(whole_calls(table.to_batches(max_chunksize=4))) == [rows[:3], rows[3:6], rows[6:]]


def test_isolation_splits_accepted_from_rejected(spark):
    out = deliver(_calls(spark, [("reject_blank", ["E1", "", "E2"])]), FaultPlanSink()).collect()
    assert sorted((r.position, r.status) for r in out) == [(1, "sent"), (2, "rejected"), (3, "sent")]
    assert all(r.batch_attempts == 3 and r.batch_accepted is False and r.isolated for r in out)


def test_outage_stops_the_window(spark):
    out = deliver(_calls(spark, [(None, ["E1"]), ("outage", ["E2", "E3"]), (None, ["E4"])]),
                  FaultPlanSink()).collect()
    status = {r.batch_no: r.status for r in out}
    assert status == {1: "sent", 2: "pending", 3: "undelivered"}


def test_healthy_sink_takes_one_call(spark):
    out = deliver(_calls(spark, [(None, ["E1", ""])]), FaultPlanSink()).collect()
    assert all(r.batch_accepted and r.batch_attempts == 1 and r.status == "sent" for r in out)


def test_validation_reasons_and_wall_clock(spark):
    rows = [("1", "P1", "2026-01-01T08:00:00+08:00", "1234"), ("2", "P1", "2026-01-01T08:00:00.9Z", " 1234"),
            ("3", None, "2026-01-01T08:00:00+08:00", "1"), ("4", "P1", "2026-01-01T08:00:00", "x1"),
            ("5", "P1", "20260101T080000", "1"), ("6", "P1", "2026-13-01T08:00:00", "1"),
            ("7", "", "2026-01-01 08:00", "+7"), ("8", "P1", None, "1"), ("9", "P1", "2026-02-29T08:00:00", "1")]
    df = spark.createDataFrame([(e, p, None, t, d, 196893, -1, -1, datetime(2026, 1, 1)) for e, p, t, d in rows],
                               SWIPES)
    got = {r.eventId: (r.reason, r.door_code, None if r.wall_clock is None else str(r.wall_clock))
           for r in with_validation(df).collect()}
    assert got == {
        "1": (None, 1234, "2026-01-01 08:00:00"), "2": (None, 1234, "2026-01-01 08:00:00"),
        "3": ("no_person", 1, "2026-01-01 08:00:00"), "4": ("bad_door", None, "2026-01-01 08:00:00"),
        "5": ("bad_time", 1, None), "6": ("bad_time", 1, None), "7": (None, 7, "2026-01-01 08:00:00"),
        "8": ("bad_time", 1, None), "9": ("bad_time", 1, None)}


def test_record_issues(spark):
    df = spark.createDataFrame([(None, None, None), ("E1", "2026-13-45 99:99:99", "Gate"), (" ", "x", " ")],
                               "e string, t string, l string")
    got = [r[0] for r in df.select(record_issues(F.col("e"), F.col("t"), F.col("l"))).collect()]
    assert got == [["empty employee_no", "bad logtime", "empty location"], [], ["bad logtime"]]


@pytest.mark.parametrize("order", ["desc", "asc"])
def test_cards_swiped_without_a_break(spark, monkeypatch, order):
    """Cards used every minute or so, over many parts of a piece, against a scan of all swipes."""
    monkeypatch.setattr(dedup, "PART_SECONDS", 1000)
    draw, swipes = random.Random(2), []
    for employee, step in (("A", 60), ("B", 299), ("C", 90), ("D", 4000), ("", 50), ("F", 7)):
        at = -5000
        while at < 20_000:
            at += draw.randrange(1, 2 * step)
            swipes += [(f"e{len(swipes) + i:05}", employee, at) for i in range(draw.choice([1, 1, 1, 2]))]
    want, last, seen = [], {}, set()
    for event, employee, at in sorted(swipes, key=lambda s: (-s[2] if order == "desc" else s[2], s[0])):
        if employee == "" and at not in seen:
            seen.add(at)
            want.append(event)
        elif employee and abs(last.get(employee, 1 << 40) - at) >= 300:
            last[employee] = at
            want.append(event)
    rows = spark.createDataFrame(swipes, "eventId string, employee_no string, sec long")
    got = dedup_swipes(rows, [], 300, order, split_pieces=True).collect()
    assert sorted(r.eventId for r in got) == sorted(want)


def test_a_task_that_fails_midway_sends_nothing_twice(spark, tmp_path):
    """The sender writes down what it gets, and breaks once at the third of five batches."""
    calls = _calls(spark, [("ok", [f"E{i}", f"F{i}"]) for i in range(5)]).withColumn("group_id", F.lit("one window"))
    seen, log = str(tmp_path / "seen"), str(tmp_path / "log")

    def sender(context, records):
        with open(seen, "a+") as file:
            file.seek(0)
            before = file.read().split()
            file.write(records[0]["employee_no"] + "\n")
        if len(before) == 2:
            raise ConnectionError("made up for the test")
        return True

    with pytest.raises(Exception, match="made up for the test"):
        deliver(calls, sender, log=log).collect()
    again = deliver(calls, sender, log=log).collect()
    assert [r.status for r in again] == ["sent"] * 10
    with open(seen) as file:
        assert file.read().split() == ["E0", "E1", "E2", "E2", "E3", "E4"]
    assert len(deliver(calls, sender, log=log).collect()) == 10
    with open(seen) as file:
        assert len(file.read().split()) == 6
