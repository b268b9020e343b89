"""Searching swipes by time, attributes and person, and merging the retry queue, on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gatehouse.plans.retry import merge_failed

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def hourly(spark):
    """One swipe an hour, for two days from midnight at the site (+08:00)."""
    first = dt.datetime(2026, 2, 28, 16, tzinfo=UTC)
    return spark.createDataFrame([(h, first + dt.timedelta(hours=h)) for h in range(48)], "hour int, event_ts timestamp")


def test_queue_keeps_attempts_and_takes_each_new_window_once(spark):
    a, b, c = (dt.datetime(2026, 3, 1, h) for h in (1, 2, 3))
    queued = spark.createDataFrame([(a, b, 1), (a, b, 2)], "start timestamp, end timestamp, attempts int")
    new = spark.createDataFrame([(a, b), (b, c), (b, c)], "start timestamp, end timestamp")
    assert sorted(tuple(r) for r in merge_failed(queued, new).collect()) == [(a, b, 2), (b, c, 0)]
