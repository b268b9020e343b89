"""Settings of the attendance sync.

Every job takes its parameters explicitly; the defaults below are the values a
site runs with and the ones the sync's behaviour is specified against.
"""

from __future__ import annotations

from dataclasses import dataclass

# Site clock offset of the door-access system; event text without an offset is
# read at this offset, and local days and window bounds are rendered with it.
SITE_OFFSET = "+08:00"
SITE_OFFSET_SECONDS = 8 * 3600

# Attendance windows are 30 minutes long and aligned to the epoch (and so to
# the hour at the site offset).
WINDOW_SECONDS = 30 * 60

# A swipe less than this many seconds after the last kept one of the same
# employee in the same scope is a repeat.
MIN_GAP_SECONDS = 300

# Event type of attendance swipes at the source.
ATTENDANCE_EVENT_TYPE = 196893

# Door type whose swipes count; compared exactly.
ACTIVE_DOOR_TYPE = "Door"

# Paged source: events per page and doors per request.
PAGE_SIZE = 50
DOORS_PER_CHUNK = 10

# Attendance sink: records per call and attempts per call.
BATCH_SIZE = 100
SEND_ATTEMPTS = 3

# Failed windows are retried once per round and given up at this many attempts.
RETRY_LIMIT = 10

# Employee-code rewrite and the foreign-worker cohort prefix.
CODE_PREFIX = "FW"
COHORT_PREFIX = "FW-"

# Dimension tables are broadcast only when they hold at most this many rows;
# larger ones are joined by shuffle (with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class SyncSettings:
    """Bundle of the parameters above, for callers that pass them around."""

    site_offset: str = SITE_OFFSET
    window_seconds: int = WINDOW_SECONDS
    min_gap_seconds: int = MIN_GAP_SECONDS
    event_type: int = ATTENDANCE_EVENT_TYPE
    page_size: int = PAGE_SIZE
    doors_per_chunk: int = DOORS_PER_CHUNK
    batch_size: int = BATCH_SIZE
    send_attempts: int = SEND_ATTEMPTS
    retry_limit: int = RETRY_LIMIT
    cohort_prefix: str = COHORT_PREFIX
