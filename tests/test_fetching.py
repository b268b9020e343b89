"""Landing the pages of the event source: from stored swipes, and from a plain function."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gatehouse import jobs
from gatehouse.plans.fetching import by_calling, landed_pages
from gatehouse.sources.tables import DOORS
from tests import brute
from tests.compare import norm
from tests.test_presence import half_hour


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_pages_of_every_window(spark, root, folder):
    path = f"{root}/{folder}"
    swipes, doors = brute.load(path, "swipes"), brute.load(path, "doors")
    active = doors[doors.type == "Door"].sort_values(["ordinal", "door_id"]).door_id.tolist()
    valid = brute.valid_swipes(swipes)
    served = defaultdict(list)
    for e in valid.sort_values("eventId").sort_values("event_ts", ascending=False, kind="stable").itertuples():
        if e.eventType == 196893 and e.door_code in active:
            served[half_hour(norm(e.event_ts.to_pydatetime())), active.index(e.door_code) // 10].append(e.eventId)
    want = {}
    for window in {half_hour(norm(ts.to_pydatetime())) for ts in valid.event_ts}:
        for chunk in range(math.ceil(len(active) / 10)):
            events = served[window, chunk]
            for page in range(max(1, math.ceil(len(events) / 50))):
                want[window, chunk, page + 1] = (tuple(map(str, active[chunk * 10:chunk * 10 + 10])), len(events), tuple(events[page * 50:page * 50 + 50]))
    found = jobs.source_page_landing(spark, path).collect()
    assert {tuple(map(norm, r[:3])): tuple(map(norm, r[3:])) for r in found} == want and len(found) == len(want)


def test_pages_from_a_function(spark, tmp_path):
    """Made-up answers: 120 events at the first ten doors, an error code at the eleventh, and one page that fails."""
    def ask(start, doors, page):
        if doors == ["11"]:
            return json.dumps({"code": "-1", "msg": "busy", "data": None})
        if page == 3:
            raise TimeoutError("no answer")
        return json.dumps({"code": 0, "data": {"total": 120, "list": [{"eventId": f"{start} {page}"}]}})

    doors = spark.createDataFrame([(i, "Door", f"Gate {i}", "IN", i) for i in range(1, 12)], DOORS)
    windows = spark.createDataFrame([(datetime(2026, 3, 2),)], "window_start timestamp")
    found = landed_pages(windows, doors, by_calling(ask), str(tmp_path)).select("page_no", "total", F.col("events.eventId")).collect()
    assert sorted(map(tuple, found)) == [(p, 120, [f"2026-03-02T08:00:00+08:00 {p}"]) for p in (1, 2)]
    failed = spark.read.schema("chunk_no int, page_no int, message string").parquet(f"{tmp_path}/failed").collect()
    assert sorted(map(tuple, failed)) == [(0, 3, "TimeoutError: no answer"), (1, 1, "-1: busy")]
