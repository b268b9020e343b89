"""Dead letters completed later, against a row-by-row version."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gatehouse import jobs
from tests import brute
from tests.compare import norm
from tests.test_resync import delivered

CUTOFF = datetime(2026, 3, 15, 16)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_dead_letters_are_completed(spark, root, folder):
    path = f"{root}/{folder}"
    swipes, persons, doors, faults = (brute.load(path, n) for n in ("swipes", "persons", "doors", "sink_faults"))
    early = persons[[norm(p.to_pydatetime()) <= CUTOFF for p in persons.fetchedAt]]
    before, now = brute.candidates(swipes, early, doors), brute.candidates(swipes, persons, doors)
    known = dict(zip(now.eventId, now.employee_no, strict=True))
    kept = before[before.eventId.isin(brute.dedup(before))]
    refusing = {norm(datetime.fromisoformat(f.window_start)) for f in faults.itertuples() if f.fault == "reject_blank"}
    found = {r.eventId: r for r in jobs.dead_letter_repair(spark, path).collect()}
    sent = defaultdict(list)
    dead = defaultdict(list)
    for r in kept.itertuples():
        window = norm(r.window_start.to_pydatetime())
        if r.eventId in found:
            assert r.employee_no == "" and window in refusing
            dead[window].append(r)
        elif window in refusing and r.employee_no:
            sent[window, brute.rewrite(r.employee_no)].append(r.sec)
    # A batch of blanks only stops its window, so there some records are neither sent nor refused.
    stopped = {norm(r.window_start) for r in spark.read.parquet(*ledgers(spark)).where("status = 'pending'").select("window_start").distinct().collect()}
    assert sum(map(len, dead.values())) == len(found)
    for window, rows in dead.items():
        if window in stopped:
            continue
        assert len(rows) == delivered([[r.employee_no for r in kept.itertuples() if norm(r.window_start.to_pydatetime()) == window]], "reject_blank")[1]
        for r in sorted(rows, key=lambda r: (-r.sec, r.eventId)):
            employee = brute.rewrite(known[r.eventId])
            times = sent[window, employee]
            status = "unresolved" if not employee else "duplicate" if any(abs(t - r.sec) < 300 for t in times) else "sent"
            if status == "sent":
                times.append(r.sec)
            got = found[r.eventId]
            assert (got.employee_no, got.logtime, got.location, got.status) == (employee, r.logtime, r.location, status)


def ledgers(spark):
    """The ledger of the latest repair below the session's shared folder."""
    from pathlib import Path
    runs = Path(spark.conf.get("spark.checkpoint.dir"), "gatehouse", "dead_letter_repair").iterdir()
    latest = max(runs, key=lambda p: p.stat().st_mtime)
    again = spark.read.parquet(f"{latest}/ledger").where(F.col("call_id").endswith("#repair"))
    assert again.where("status != 'sent'").count() == 0
    return [f"{latest}/ledger"]
