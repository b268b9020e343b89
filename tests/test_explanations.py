"""Records from landed pages, the fate of every event, and corrections, against row-by-row versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from gatehouse import jobs
from gatehouse.plans.attendance import RECORD_COLUMNS
from gatehouse.plans.corrections import corrected
from tests import brute

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def tables(root, folder, *names):
    return [brute.load(f"{root}/{folder}", name) for name in names]


def parsed(body):
    try:
        found = json.loads(body)
    except ValueError:
        return None
    return found if isinstance(found, dict) and str(found.get("code")) == "0" else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_landed_page_records(spark, root, folder):
    pages, persons, doors = tables(root, folder, "page_responses", "persons", "doors")
    codes = {p.personId: p.personCode or "" for p in persons.itertuples() if p.code == "0"}
    door = {d.door_id: (d.doorName, d.indicator or "") for d in doors.itertuples()}
    windows = defaultdict(lambda: defaultdict(dict))
    for p in sorted(pages.itertuples(), key=lambda p: (p.fetched_at, p.fetch_id)):
        chunk = windows[p.site_code, p.window_start][p.chunk_no]
        body = parsed(p.body)
        if body:
            chunk[p.page_no] = body["data"]["list"] or []
            chunk["total"] = body["data"]["total"] or 0
    want = []
    for window, chunks in windows.items():
        last, blanks = {}, set()
        for chunk_no in sorted(chunks):
            chunk = chunks[chunk_no]
            expected = max(1, math.ceil(chunk.get("total", 0) / 50))
            whole = True
            for page_no in range(1, expected + 1):
                if page_no not in chunk:
                    whole = False
                    break
                for position, e in enumerate(chunk[page_no], 1):
                    where = None if e.get("doorIndexCode") is None else brute.parse_door(str(e["doorIndexCode"]))
                    time = brute.parse_time(e.get("eventTime"))
                    if e.get("personId") is None or where is None or time is None:
                        continue
                    employee, wall = codes.get(e["personId"], ""), time[1]
                    if employee:
                        if employee in last and abs((wall - last[employee]).total_seconds()) < 300:
                            continue
                        last[employee] = wall
                    elif wall in blanks:
                        continue
                    else:
                        blanks.add(wall)
                    name, indicator = door.get(where, ("", ""))
                    want.append((*window, chunk_no, page_no, position, e.get("eventId"), brute.rewrite(employee),
                                 f"{wall:%Y-%m-%d %H:%M:%S}", indicator, name, ""))
            if not whole:
                break
    assert want and Counter(map(tuple, jobs.landed_page_records(spark, f"{root}/{folder}").collect())) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_swipe_fate(spark, root, folder):
    swipes, persons, doors, faults = tables(root, folder, "swipes", "persons", "doors", "sink_faults")
    found = jobs.swipe_fate(spark, f"{root}/{folder}").collect()
    fates = {r.eventId: r for r in found}
    assert len(found) == len(fates) and fates.keys() == set(swipes.eventId)
    valid = brute.valid_swipes(swipes)
    assert {e for e, r in fates.items() if r.fate == "quarantined"} == set(swipes.eventId) - set(valid.eventId)
    assert {e for e, r in fates.items() if r.fate == "other_type"} == set(valid[valid.eventType != 196893].eventId)
    cands = brute.candidates(swipes, persons, doors)
    kept = brute.dedup(cands)
    delivered = {"sent", "rejected", "pending", "undelivered"}
    assert {e for e, r in fates.items() if r.fate in delivered} == kept
    assert {e for e, r in fates.items() if r.fate == "duplicate"} == set(cands.eventId) - kept
    fault = {f.window_start: f.fault for f in faults.itertuples()}
    row = {c.eventId: c for c in cands.itertuples()}
    for e, r in fates.items():
        if r.fate == "quarantined":
            assert r.window_start is None and r.kept_eventId is None
        if r.fate == "duplicate":
            mine, other = row[e], row[r.kept_eventId]
            assert r.kept_eventId in kept and (mine.window_start, mine.employee_no) == (other.window_start, other.employee_no)
            assert 0 <= other.sec - mine.sec < (300 if mine.employee_no else 1)
        elif r.fate in delivered:
            start = (row[e].window_start + timedelta(hours=8)).strftime("%Y-%m-%dT%H:%M:%S+08:00")
            assert r.kept_eventId is None
            assert (r.fate in ("pending", "undelivered")) if fault.get(start) == "outage" else (r.fate == "sent" or start in fault)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("grace", [0, 3600])
def test_attendance_corrections(spark, root, folder, grace):
    swipes, persons, doors = tables(root, folder, "swipes", "persons", "doors")
    cands = brute.candidates(swipes, persons, doors)
    late = [utc(r.receivedAt) > r.window_start + timedelta(seconds=1800 + grace) for r in cands.itertuples()]
    on_time = cands[[not x for x in late]]
    full, closing = brute.records(cands, brute.dedup(cands)), brute.records(on_time, brute.dedup(on_time))
    want = {(e, "missing", *full[e]) for e in full.keys() - closing.keys()} | {(e, "superseded", *closing[e]) for e in closing.keys() - full.keys()}
    changes = jobs.attendance_corrections(spark, f"{root}/{folder}", grace)
    assert Counter((r.eventId, r.change, *r[3:]) for r in changes.collect()) == Counter(want)
    window = dict(zip(cands.eventId, cands.window_start, strict=True))
    before = spark.createDataFrame([(window[e].to_pydatetime(), e, *r) for e, r in closing.items()],
                                   "window_start timestamp, eventId string, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS[2:]))
    assert {r.eventId: tuple(r[2:]) for r in corrected(before, changes).collect()} == full
