"""Stays, head counts and the person table against row-by-row versions."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from gatehouse import jobs
from gatehouse.plans.people import refreshed_people
from tests import brute
from tests.compare import norm

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def half_hour(ts):
    return ts - timedelta(minutes=ts.minute % 30, seconds=ts.second, microseconds=ts.microsecond)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stays_and_headcount(spark, root, folder):
    path = f"{root}/{folder}"
    cands = brute.candidates(*(brute.load(path, n) for n in ("swipes", "persons", "doors")))
    gates = cands[(cands.employee_no != "") & cands.indicator.isin(["IN", "OUT"])].sort_values(["event_ts", "eventId"])
    done, present = [], {}
    for e in gates.itertuples():
        ts = e.event_ts.to_pydatetime()
        if e.indicator == "IN":
            present.setdefault(e.employee_no, [e.eventId, ts, 0])[2] += 1
        elif e.employee_no in present:
            entry, since, entries = present.pop(e.employee_no)
            done.append((e.employee_no, entry, since, e.eventId, ts, entries, (ts - since) // timedelta(seconds=1)))
    done += [(who, entry, since, None, None, entries, None) for who, (entry, since, entries) in present.items()]
    want = Counter(tuple(map(norm, s)) for s in done)
    assert want and Counter(tuple(map(norm, r)) for r in jobs.onsite_stays(spark, path).collect()) == want
    came, went = (Counter(half_hour(norm(s[i])) for s in done if s[i]) for i in (2, 4))
    inside, rows = 0, []
    for window in sorted(came | went):
        inside += came[window] - went[window]
        rows.append((window, came[window], went[window], inside))
    assert sorted(tuple(map(norm, r)) for r in jobs.site_headcount(spark, path).collect()) == rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_table_is_extended(spark, root, folder):
    path = f"{root}/{folder}"
    swipes, persons, doors = (brute.load(path, n) for n in ("swipes", "persons", "doors"))
    cutoff = datetime(2026, 3, 15, 16, tzinfo=timezone.utc)
    rows = {p.personId: ((p.personCode or "", p.personName or "", True) if p.code == "0" else ("", "", False), norm(p.fetchedAt.to_pydatetime()) <= norm(cutoff))
            for p in persons.itertuples()}
    want = {person: (*row, False) for person, (row, early) in rows.items() if early}
    for person in set(brute.candidates(swipes, persons, doors).personId) - want.keys():
        want[person] = (*rows.get(person, (("", "", False),))[0], True)
    found = jobs.person_lookup_refresh(spark, path)
    assert {r.personId: tuple(r[1:]) for r in found.collect()} == want and found.count() == len(want)

    def nobody(ids):
        assert ids.count() == 0
        return spark.createDataFrame([], "personId string, personCode string, personName string, code string")

    assert refreshed_people(found, found.select("personId"), nobody).count() == len(want)
