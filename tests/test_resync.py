"""Failed windows synced again, against a row-by-row version, and tables that change together."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.delivery import FaultPlanSink
from gatehouse.operators.ingest import valid_swipes
from gatehouse.operators.paging import pack_pages
from gatehouse.plans.resync import resync_failed
from gatehouse.sources.tables import FAILED_WINDOWS, Tables
from gatehouse.sources.versions import VersionedTables
from tests import brute

OFFSET = timezone(timedelta(hours=8))


def delivered(batches, fault):
    """How many records of a window end as sent, rejected and pending."""
    sent = rejected = 0
    for batch in batches:
        blank = sum(not employee for employee in batch)
        if fault == "outage" or (fault == "reject_blank" and blank == len(batch)):
            return sent, rejected, len(batch)
        refused = blank if fault == "reject_blank" else 0
        sent, rejected = sent + len(batch) - refused, rejected + refused
    return sent, rejected, 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_resync_of_every_window(spark, root, folder):
    path = f"{root}/{folder}"
    t = Tables(spark, path)
    swipes, persons, doors, faults, states = (brute.load(path, n) for n in ("swipes", "persons", "doors", "sink_faults", "sync_states"))
    active = doors[doors.type == "Door"].sort_values(["ordinal", "door_id"])
    current = sorted(str(d) for d in active.door_id)
    cands = brute.candidates(swipes, persons, doors)
    pages = brute.page_numbers(cands, {d: i // 10 for i, d in enumerate(active.door_id)})
    kept = brute.dedup(cands)
    employee = dict(zip(cands.eventId, cands.employee_no, strict=True))
    survivors, last_page = defaultdict(lambda: defaultdict(list)), defaultdict(int)
    for event, (start, _, page, seq) in pages.items():
        last_page[start] = max(last_page[start], page)
        if event in kept:
            survivors[start][page].append((seq, employee[event]))
    saved = defaultdict(list)
    for s in states.itertuples():
        try:
            doc = json.loads(s.content)
        except ValueError:
            continue
        if s.file_name.endswith(".json") and isinstance(doc.get("query"), dict):
            saved[doc["query"]["start"], doc["query"]["end"]].append((s.file_name, doc))
    starts = {start.astimezone(OFFSET) for start in list(last_page)[::3]} | {datetime(2031, 1, 1, tzinfo=OFFSET)}
    queue = {(f"{a:%Y-%m-%dT%H:%M:%S}+08:00", f"{a + timedelta(minutes=30):%Y-%m-%dT%H:%M:%S}+08:00") for a in starts} | set(saved)
    attempts = {window: i % 10 for i, window in enumerate(sorted(queue))}
    fault = {f.window_start: f.fault for f in faults.itertuples()}
    want, states_left = {}, {s.file_name for s in states.itertuples()}
    for window, tries in attempts.items():
        batches, after = [], 0
        for name, doc in sorted(saved[window], key=lambda s: s[0]):
            pending = doc.get("pending") or {}
            if pending.get("records"):
                batches.append([r.get("employee_no") for r in pending["records"]])
            query = doc["query"]
            if sorted(query["doors"]) == current and query["event_type"] == 196893:
                after = max(after, doc.get("page") or 0, *(pending.get("pages") or [0]))
        start = datetime.fromisoformat(window[0]).astimezone(timezone.utc)
        left = range(after + 1, last_page[start] + 1)
        rows = [[e for _, e in sorted(survivors[start][p])] for p in left]
        for numbers, _ in pack_pages(left, map(len, rows)):
            batches.append([e for p in numbers for e in rows[p - after - 1]])
        sent, rejected, pending = delivered(batches, fault.get(window[0]))
        status = "recovered" if not pending else "gave_up" if tries + 1 >= 10 else "queued"
        want[window] = (status, tries + bool(pending), sent, rejected)
        if status == "recovered":
            states_left -= {name for name, _ in saved[window]}
    failed = spark.createDataFrame([(*w, n) for w, n in attempts.items()] + [(*w, 0) for w in sorted(attempts)[:3]], FAILED_WINDOWS)
    tables = SimpleNamespace(persons=t.persons, doors=t.doors, sink_faults=t.sink_faults, sync_states=t.sync_states, failed_windows=failed)
    out = tempfile.mkdtemp(prefix="gatehouse-resync-")
    store = VersionedTables(spark, f"{out}/store")
    found = {tuple(r[:2]): tuple(r[2:]) for r in resync_failed(spark, tables, valid_swipes(t.swipes), out, store, FaultPlanSink()).collect()}
    assert found == want
    assert {tuple(r) for r in store.read("failed_windows", failed).collect()} == {(*w, r[1]) for w, r in want.items() if r[0] == "queued"}
    assert {r.file_name for r in store.read("states", t.sync_states).collect()} == states_left
    gave_up = sorted(w[0] for w, r in want.items() if r[0] == "gave_up")
    assert [r.windows for r in spark.read.schema("count long, windows array<string>").parquet(f"{out}/alerts").collect()] == [gave_up] * bool(gave_up)


def test_a_run_that_stops_halfway_leaves_the_version_before(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="gatehouse-versions-"))
    first, second = spark.range(3), spark.range(5)
    assert store.read("a", first).count() == 3
    store.commit({"a": second, "b": first})
    broken = first.select(F.when(F.col("id") == 1, F.raise_error(F.lit("stop"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.commit({"a": first, "b": broken})
    assert (store.read("a", first).count(), store.read("b", first).count(), store.latest()[0]) == (5, 3, 1)
    store.commit({"a": store.read("a", first).where("id > 3"), "b": first})
    assert [r.id for r in store.read("a", first).collect()] == [4]
