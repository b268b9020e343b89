"""Row-by-row Python restatement of the attendance rules, used as a test oracle.

Written independently of the Spark operators and kept deliberately plain:
loops over pandas rows, no vectorisation.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pandas as pd

TIME_RE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?")
DOOR_RE = re.compile(r"[+-]?\d+")
SITE = timezone(timedelta(hours=8))


def parse_time(text):
    """(instant, wall clock) or None."""
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    if off is None:
        tz = SITE
    elif off == "Z":
        tz = timezone.utc
    else:
        sign = 1 if off[0] == "+" else -1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 18 or om > 59:
            return None
        tz = timezone(sign * timedelta(hours=oh, minutes=om))
    micros = int((frac or ".0")[1:7].ljust(6, "0"))
    instant = wall.replace(tzinfo=tz, microsecond=micros).astimezone(timezone.utc)
    return instant, wall


def parse_door(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not DOOR_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def validate(swipes: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in swipes.itertuples(index=False):
        reason = None
        door = parse_door(r.doorIndexCode)
        t = parse_time(r.eventTime)
        if r.personId is None:
            reason = "no_person"
        elif door is None:
            reason = "bad_door"
        elif t is None:
            reason = "bad_time"
        d = r._asdict()
        d.update(reason=reason, door_code=door,
                 event_ts=t[0] if t else None, wall_clock=t[1] if t else None)
        rows.append(d)
    return pd.DataFrame(rows)


def valid_swipes(swipes: pd.DataFrame) -> pd.DataFrame:
    v = validate(swipes)
    v = v[v.reason.isna()].copy()
    v["_r"] = pd.to_datetime(v.receivedAt, utc=True)
    v = v.sort_values(["eventId", "_r"], kind="stable")
    return v.drop_duplicates("eventId", keep="first").drop(columns="_r")


def candidates(swipes, persons, doors, event_type=196893):
    v = valid_swipes(swipes)
    v = v[v.eventType == event_type]
    active = doors[doors.type == "Door"].set_index("door_id")
    v = v[v.door_code.isin(active.index)].copy()
    ok = persons[persons.code == "0"].set_index("personId")
    codes = ok.personCode.to_dict()
    v["employee_no"] = [("" if codes.get(p) is None else codes.get(p)) for p in v.personId]
    v["logtime"] = [w.strftime("%Y-%m-%d %H:%M:%S") for w in v.wall_clock]
    v["location"] = [active.doorName[c] for c in v.door_code]
    v["indicator"] = [("" if active.indicator[c] is None or pd.isna(active.indicator[c])
                       else active.indicator[c]) for c in v.door_code]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    v["window_start"] = [epoch + timedelta(seconds=(int((t - epoch).total_seconds()) // 1800) * 1800)
                         for t in v.event_ts]
    v["sec"] = [int((w - datetime(1970, 1, 1)).total_seconds()) for w in v.wall_clock]
    return v


def dedup(c: pd.DataFrame, scope=("window_start",), order="desc", gap=300):
    """eventIds kept, scanning each scope by logtime (order) then eventId ascending."""
    kept = set()
    groups = c.groupby(list(scope)) if scope else [((), c)]
    for _, g in groups:
        g = g.assign(_s=-g.sec if order == "desc" else g.sec).sort_values(["_s", "eventId"])
        last, blank_seen = {}, set()
        for r in g.itertuples(index=False):
            if r.employee_no == "":
                if r.sec not in blank_seen:
                    blank_seen.add(r.sec)
                    kept.add(r.eventId)
            else:
                prev = last.get(r.employee_no)
                if prev is None or abs(prev - r.sec) >= gap:
                    last[r.employee_no] = r.sec
                    kept.add(r.eventId)
    return kept


def rewrite(code: str) -> str:
    return "FW-" + code[2:] if code.startswith("FW") else code


def load(folder: str, table: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    df = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").df()
    return df.astype(object).where(df.notna(), None)


def records(c: pd.DataFrame, kept: set) -> dict:
    """eventId -> expected record tuple after the rewrite."""
    k = c[c.eventId.isin(kept)]
    return {r.eventId: (rewrite(r.employee_no), r.logtime, r.indicator, r.location, "")
            for r in k.itertuples()}


def page_numbers(c: pd.DataFrame, chunk_of_door: dict, page_size: int = 50) -> dict:
    """eventId -> (window_start, chunk_no, page_no, seq)."""
    c = c.assign(chunk_no=[chunk_of_door[d] for d in c.door_code])
    out = {}
    for ws, g in c.groupby("window_start"):
        g = g.assign(_t=[-(t.timestamp()) for t in g.event_ts]).sort_values(["chunk_no", "_t", "eventId"])
        offset, seq = 0, 0
        for ch, gc in g.groupby("chunk_no", sort=True):
            for i, r in enumerate(gc.itertuples(), start=1):
                seq += 1
                out[r.eventId] = (ws, ch, offset + (i - 1) // page_size + 1, seq)
            offset += -(-len(gc) // page_size)
    return out
