"""Saved-state jobs against plain-Python readings of the state documents."""

from __future__ import annotations

import hashlib
import json

import pytest

from gatehouse import jobs
from tests import brute

FOLDERS = ["odd", "sf0.1"]


def _docs(path):
    """(file_name, doc or None, usable, pending) for every state row."""
    out = []
    for r in brute.load(path, "window_states").itertuples():
        try:
            doc = json.loads(r.content)
        except ValueError:
            doc = None
        obj = isinstance(doc, dict)
        usable = r.file_name.endswith(".json") and obj and isinstance(doc.get("query"), dict)
        pending = (doc.get("pending") or {}) if obj else {}
        recs = pending.get("records") or [] if isinstance(pending, dict) else []
        out.append((r.file_name, doc if obj else None, usable, recs))
    return out


def _faults(path):
    return {r.window_start: r.fault for r in brute.load(path, "sink_faults").itertuples()}


def _rejects(fault, recs):
    if fault == "outage":
        return True
    return fault == "reject_blank" and any((x.get("employee_no") or "") == "" for x in recs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_key_and_stale_files(spark, root, folder):
    path = f"{root}/{folder}"
    want = {}
    for name, doc, usable, _ in _docs(path):
        if usable:
            q = doc["query"]
            ident = {"start": q.get("start"), "end": q.get("end"), "doors": sorted(q.get("doors") or []),
                     "event_type": q.get("event_type")}
            want[name] = hashlib.sha1(json.dumps(ident, sort_keys=True).encode()).hexdigest()[:16]
    got = {r.file_name: r.key for r in jobs.window_key(spark, path).collect()}
    assert got == want
    stale = {r.file_name: r.expected_name for r in jobs.stale_state_files(spark, path).collect()}
    assert stale == {n: k + ".json" for n, k in want.items() if n != k + ".json"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_and_batch_summary(spark, root, folder):
    path = f"{root}/{folder}"
    fields = ["employee_no", "logtime", "indicator", "location", "remarks"]
    want, summary = {}, {}
    for name, doc, usable, recs in _docs(path):
        if usable and recs:
            want[name] = json.dumps([{f: (x.get(f) if x.get(f) is not None else "") for f in fields}
                                     for x in recs])
            times = [x.get("logtime") for x in recs if x.get("logtime")]
            summary[name] = (len(recs), min(times) if times else None, max(times) if times else None)
    got = {r.file_name: r.payload for r in jobs.batch_json_payload(spark, path).collect()}
    assert got == want
    got_s = {r.file_name: (r.records, r.min_logtime, r.max_logtime)
             for r in jobs.batch_summary(spark, path).collect()}
    assert got_s == summary


@pytest.mark.parametrize("folder", FOLDERS)
def test_resend_reports(spark, root, folder):
    path = f"{root}/{folder}"
    faults = _faults(path)
    verdicts, poison, letters = {}, {}, []
    for name, doc, usable, recs in _docs(path):
        if not (usable and recs):
            continue
        q = doc["query"]
        fault = faults.get(q.get("start"))
        if not _rejects(fault, recs):
            verdicts[name] = ("sent", len(recs), len(recs), True, 1)
            continue
        singles = [not _rejects(fault, [x]) for x in recs]
        for i, ok in enumerate(singles, start=1):
            poison[(name, i)] = ok
        verdict = "isolated" if any(singles) else "outage"
        verdicts[name] = (verdict, len(recs), sum(singles), False, 3)
        if verdict == "isolated":
            letters += [f"{q.get('start')} → {q.get('end')}" for x, ok in zip(recs, singles) if not ok]
    got_v = {r.file_name: (r.verdict, r.records, r.accepted) for r in jobs.batch_verdict(spark, path).collect()}
    assert got_v == {k: v[:3] for k, v in verdicts.items()}
    got_b = {r.file_name: (r.accepted, r.attempts) for r in jobs.batched_delivery(spark, path).collect()}
    assert got_b == {k: v[3:] for k, v in verdicts.items()}
    got_p = {(r.file_name, r.position): r.accepted for r in jobs.poison_isolation(spark, path).collect()}
    assert got_p == poison
    got_d = sorted(r.window for r in jobs.dead_letter_sink(spark, path).collect())
    assert got_d == sorted(letters)
    progress = {r.file_name: (r.verdict, r.new_page, r.done) for r in jobs.delivery_progress(spark, path).collect()}
    for name, doc, usable, recs in _docs(path):
        if usable:
            page = doc.get("page") or 0
            v = verdicts.get(name, (None,))[0]
            pages = (doc.get("pending") or {}).get("pages") or []
            new = max([page, *pages]) if v in ("sent", "isolated") else page
            assert progress[name] == (v, new, v != "outage")


@pytest.mark.parametrize("folder", FOLDERS)
def test_triage_summary(spark, root, folder):
    path = f"{root}/{folder}"
    faults = _faults(path)
    want = {}
    for name, doc, usable, recs in _docs(path):
        if not (name.endswith(".json") and doc is not None and recs):
            continue
        q = doc.get("query") if isinstance(doc.get("query"), dict) else None
        fault = faults.get(q.get("start")) if q else None
        flagged, rejected = [], 0
        for i, x in enumerate(recs, start=1):
            lt = x.get("logtime") or ""
            bad_time = not (len(lt) == 19 and lt[4] == "-" and lt[7] == "-" and lt[10] == " "
                            and lt[13] == ":" and lt[16] == ":"
                            and all(lt[j].isdigit() for j in range(19) if j not in (4, 7, 10, 13, 16)))
            if (x.get("employee_no") or "") == "" or bad_time or (x.get("location") or "") == "":
                flagged.append(i)
            rejected += _rejects(fault, [x])
        want[name] = (len(recs), len(flagged), rejected, flagged)
    got = {r.file_name: (r.total, r.suspicious, r.rejected, list(r.flagged))
           for r in jobs.triage_summary(spark, path).collect()}
    assert got == want
