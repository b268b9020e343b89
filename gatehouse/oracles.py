"""Reference SQL (DuckDB dialect), by query name, for queries plain SQL can state.

Each statement is defined beside the code it checks and reads the landed
tables registered as views under their own names.
"""

from gatehouse.operators import ingest, lookups
from gatehouse.plans import attendance, reports, retry
from gatehouse.sources import  state

ORACLE_SQL: dict[str, str] = {
    "swipe_ingest": ingest.SWIPE_INGEST_SQL,
    "swipe_quarantine": ingest.SWIPE_QUARANTINE_SQL,
    "event_redelivery_dedup": reports.EVENT_REDELIVERY_DEDUP_SQL,
    "tumbling_windows": reports.TUMBLING_WINDOWS_SQL,
    "wall_clock_logtime": reports.WALL_CLOCK_LOGTIME_SQL,
    "iso_window_bounds": reports.ISO_WINDOW_BOUNDS_SQL,
    "late_event_report": reports.LATE_EVENT_REPORT_SQL,
    "unknown_door_report": reports.UNKNOWN_DOOR_REPORT_SQL,
    "unresolved_person_report": reports.UNRESOLVED_PERSON_REPORT_SQL,
    "door_catalogue_reconcile": reports.DOOR_CATALOGUE_RECONCILE_SQL,
    "door_dimension": reports.DOOR_DIMENSION_SQL,
    "active_door_filter": reports.ACTIVE_DOOR_FILTER_SQL,
    "employee_code_normalise": reports.EMPLOYEE_CODE_NORMALISE_SQL,
    "person_dimension": lookups.PERSON_DIMENSION_SQL,
    "door_chunking": lookups.DOOR_CHUNKING_SQL,
    "person_lookup_join": lookups.PERSON_LOOKUP_JOIN_SQL,
    "door_lookup_join": lookups.DOOR_LOOKUP_JOIN_SQL,
    "door_semi_join": lookups.DOOR_SEMI_JOIN_SQL,
    "resolved_identity_join": lookups.RESOLVED_IDENTITY_JOIN_SQL,
    "attendance_projection": attendance.ATTENDANCE_PROJECTION_SQL,
    "blank_employee_dedup": attendance.BLANK_EMPLOYEE_DEDUP_SQL,
    "watchlist_alerts": attendance.WATCHLIST_ALERTS_SQL,
    "window_state_scan": state.WINDOW_STATE_SCAN_SQL,
    "window_state_quarantine": state.WINDOW_STATE_QUARANTINE_SQL,
    "pending_record_scan": state.PENDING_RECORD_SCAN_SQL,
    "record_validation": state.RECORD_VALIDATION_SQL,
    "orphan_windows": state.ORPHAN_WINDOWS_SQL,
    "failed_window_retry": retry.FAILED_WINDOW_RETRY_SQL,
    "retry_rounds_to_settle": retry.RETRY_ROUNDS_TO_SETTLE_SQL,
}
