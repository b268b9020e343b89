"""Attendance records, dedup flags, range scope, summaries and backfill against
the row-by-row oracle in tests/brute.py."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import pytest

from gatehouse import jobs
from tests import brute

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def oracle(root):
    cache = {}

    def get(folder):
        if folder not in cache:
            path = f"{root}/{folder}"
            sw, pe, do = brute.load(path, "swipes"), brute.load(path, "persons"), brute.load(path, "doors")
            cache[folder] = brute.candidates(sw, pe, do)
        return cache[folder]
    return get


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_attendance_records(spark, root, oracle, folder):
    c = oracle(folder)
    want = brute.records(c, brute.dedup(c))
    rows = jobs.attendance_records(spark, f"{root}/{folder}").collect()
    got = {r.eventId: (r.employee_no, r.logtime, r.indicator, r.location, r.remarks) for r in rows}
    assert len(rows) == len(got)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("order", ["desc", "asc"])
def test_min_gap_flags(spark, root, oracle, folder, order):
    c = oracle(folder)
    named = c[c.employee_no != ""]
    kept = brute.dedup(named, order=order)
    want = {e: e in kept for e in named.eventId}
    got = {r.eventId: r.kept for r in jobs.min_gap_dedup(spark, f"{root}/{folder}", order=order).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_range_scope(spark, root, oracle, folder):
    c = oracle(folder)
    want = brute.records(c, brute.dedup(c, scope=()))
    rows = jobs.attendance_records_range(spark, f"{root}/{folder}").collect()
    got = {r.eventId: (r.employee_no, r.logtime, r.indicator, r.location, r.remarks) for r in rows}
    assert got == want


def test_range_of_one_window_equals_window(spark, root, oracle):
    folder = f"{root}/sf0.01"
    one = jobs.attendance_records_range(spark, folder, "2026-03-10T08:00:00+08:00", "2026-03-10T08:30:00")
    per_window = jobs.attendance_records(spark, folder).where("window_start = timestamp'2026-03-10 00:00:00'")
    assert Counter(tuple(r) for r in one.collect()) == \
        Counter(tuple(r) for r in per_window.drop("window_start").collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_and_daily_summary(spark, root, oracle, folder):
    c = oracle(folder)
    kept = brute.dedup(c)
    want = {}
    for r in c.itertuples():
        ws = _utc(r.window_start)
        cand, sent = want.get(ws, (0, 0))
        want[ws] = (cand + 1, sent + (r.eventId in kept))
    got = {r.window_start: (r.candidates, r.sent) for r in jobs.window_summary(spark, f"{root}/{folder}").collect()}
    assert got == want
    assert all(r.duplicates == r.candidates - r.sent
               for r in jobs.window_summary(spark, f"{root}/{folder}").collect())
    days = Counter()
    for r in c[c.eventId.isin(kept)].itertuples():
        days[(r.window_start.astimezone(brute.SITE)).date()] += 1
    got_days = {r.day: r.records for r in jobs.daily_summary(spark, f"{root}/{folder}").collect()}
    assert got_days == dict(days)


def test_window_summary_with_cohort(spark, root, oracle):
    c = oracle("sf0.01")
    kept = brute.dedup(c)
    want = {}
    for r in c.itertuples():
        ws = _utc(r.window_start)
        cand, sent, dup = want.get(ws, (0, 0, 0))
        k = r.eventId in kept
        want[ws] = (cand + 1, sent + (k and brute.rewrite(r.employee_no).startswith("FW-")), dup + (not k))
    got = {r.window_start: (r.candidates, r.sent, r.duplicates)
           for r in jobs.window_summary(spark, f"{root}/sf0.01", with_cohort=True).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cohort_filter(spark, root, oracle, folder):
    c = oracle(folder)
    want = {e for e, rec in brute.records(c, brute.dedup(c)).items() if rec[0].startswith("FW-")}
    got = {r.eventId for r in jobs.cohort_filter(spark, f"{root}/{folder}").collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_backfill_merge_equals_full_recompute(spark, root, folder):
    path = f"{root}/{folder}"
    merged = Counter(tuple(r) for r in jobs.attendance_backfill_merge(spark, path).collect())
    full = Counter(tuple(r) for r in jobs.attendance_records(spark, path).collect())
    assert merged == full


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_page_numbering_and_source_order(spark, root, oracle, folder):
    c = oracle(folder)
    doors = brute.load(f"{root}/{folder}", "doors")
    active = doors[doors.type == "Door"].sort_values(["ordinal", "door_id"])
    chunk_of = {d: i // 10 for i, d in enumerate(active.door_id)}
    want = {e: (_utc(ws), ch, p, s) for e, (ws, ch, p, s) in brute.page_numbers(c, chunk_of).items()}
    pages = {r.eventId: (r.window_start, r.chunk_no, r.page_no)
             for r in jobs.global_page_numbering(spark, f"{root}/{folder}").collect()}
    seqs = {r.eventId: r.seq for r in jobs.source_order(spark, f"{root}/{folder}").collect()}
    assert pages == {e: v[:3] for e, v in want.items()}
    assert seqs == {e: v[3] for e, v in want.items()}
