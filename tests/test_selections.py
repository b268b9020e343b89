"""Attribute filters, landed events, undelivered events and failure alerts against row-by-row versions."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest

from gatehouse import jobs
from tests import brute


def parsed(text):
    try:
        found = json.loads(text)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


@pytest.mark.parametrize("wanted", [
    {}, {"event_type": -1, "mask_status": 1}, {"person_id": ""}, {"person_name": "Visitor"}, {"event_type": 197151, "temperature_status": 0}])
def test_attribute_filter(spark, root, wanted):
    path = f"{root}/sf0.001"
    rows = brute.valid_swipes(brute.load(path, "swipes"))
    names = {"event_type": "eventType", "mask_status": "maskStatus", "person_id": "personId", "person_name": "personName",
             "temperature_status": "temperatureStatus"}
    for name, value in ({"event_type": 196893} | wanted).items():
        if value not in ("", -1):
            rows = rows[rows[names[name]] == value]
    found = jobs.event_attribute_filter(spark, path, **wanted).collect()
    assert sorted(r.eventId for r in found) == sorted(rows.eventId)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_events_come_from_one_fetch_per_page(spark, root, folder):
    path = f"{root}/{folder}"
    pages = {}
    for p in sorted(brute.load(path, "page_responses").itertuples(), key=lambda p: (p.fetched_at, p.fetch_id)):
        body = parsed(p.body)
        if body and str(body.get("code")) == "0":
            pages[p.site_code, p.window_start, p.chunk_no, p.page_no] = body["data"]["list"] or []
    want = Counter((*page, i, e.get("eventId"), e.get("eventTime")) for page, events in pages.items() for i, e in enumerate(events, 1))
    found = jobs.paged_event_scan(spark, path).collect()
    assert want and Counter((*r[:5], r.eventId, r.eventTime) for r in found) == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_undelivered_events(spark, root, folder):
    path = f"{root}/{folder}"
    swipes, persons, doors, states = (brute.load(path, n) for n in ("swipes", "persons", "doors", "window_states"))
    active = doors[doors.type == "Door"].sort_values(["ordinal", "door_id"]).door_id.tolist()
    numbers = brute.page_numbers(brute.candidates(swipes, persons, doors), {d: i // 10 for i, d in enumerate(active)})
    last = Counter()
    for s in states.itertuples():
        doc = parsed(s.content)
        query = doc and doc.get("query")
        if s.file_name.endswith(".json") and isinstance(query, dict) and sorted(query["doors"]) == sorted(map(str, active)) and query["event_type"] == 196893:
            start = datetime.fromisoformat(query["start"]).astimezone(timezone.utc)
            last[start] = max(last[start], doc.get("page") or 0)
    want = {(event, page) for event, (start, _, page, _) in numbers.items() if page > last[start]}
    assert {(r.eventId, r.page_no) for r in jobs.undelivered_events(spark, path).collect()} == want


def test_failure_alerts(spark, root):
    path = f"{root}/sf0.01"
    alerts = jobs.failure_alerts(spark, path).collect()
    bodies = {str(p.fetch_id): parsed(p.body) for p in brute.load(path, "page_responses").itertuples()}
    assert {a.subject for a in alerts if a.kind == "fetch_error"} == {i for i, b in bodies.items() if b and str(b.get("code")) != "0"}
    verdicts = jobs.batch_verdict(spark, path).where("verdict = 'outage'").collect()
    assert {a.subject for a in alerts if a.kind == "outage"} == {v.file_name for v in verdicts}
    gave_up = sorted(r.start for r in jobs.failed_window_retry(spark, path).where("status = 'gave_up'").collect())
    assert [(a.window, a.count) for a in alerts if a.kind == "gave_up"] == [(", ".join(gave_up), len(gave_up))] * bool(gave_up)
