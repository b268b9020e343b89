"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads the landed tables of ``folder`` and returns a DataFrame.
Jobs that deliver, land or export write under a fresh folder below the
cluster's shared ``spark.checkpoint.dir`` and return what they wrote, read
back, so that the side effect happens exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE, RETRY_LIMIT
from gatehouse.functions.times import add_seconds, instant, iso_text, window_floor
from gatehouse.operators import ingest
from gatehouse.operators.delivery import FaultPlanSink, Sender
from gatehouse.operators.lookups import attach_door, attach_person, at_active_doors, door_chunks, \
    person_dimension as person_dim
from gatehouse.operators.paging import numbered_events, page_batches, page_survivors
from gatehouse.plans import attendance as att
from gatehouse.plans import corrections, fate, fetching, landed, people, presence, repair, reports, rerun, resend, resync, retry, search, state, sync
from gatehouse.session import landed_table, run_folder
from gatehouse.sources import pages as page_src
from gatehouse.sources import state as state_src
from gatehouse.sources.events import EventStore, swipes_by_day
from gatehouse.sources.tables import Tables
from gatehouse.sources.versions import VersionedTables

#: The sink of jobs that are given no other: it answers by the table of planned faults.
PLANNED = FaultPlanSink()


def _valid(t: Tables) -> DataFrame:
    return ingest.valid_swipes(t.swipes)


def _cands(t: Tables) -> DataFrame:
    return att.attendance_candidates(_valid(t), t.persons, t.doors)


def _valid_between(t: Tables, start: str | None, end: str | None, store: str | None) -> DataFrame:
    """Valid swipes that include those of the range: the stored ones of its days, or without ``store`` all, from raw swipes."""
    return EventStore(t.spark, store).between(start, end) if store else _valid(t)


# --- ingest -----------------------------------------------------------------

def swipe_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and land clean swipes by event date; quarantine the rest."""
    t, out = Tables(spark, folder), run_folder(spark, "swipe_ingest")
    ingest.land_quarantine(ingest.quarantined(ingest.with_validation(t.swipes)), f"{out}/quarantine")
    ingest.land_valid_swipes(ingest.valid_swipes(t.swipes).select(*ingest.INGEST_COLUMNS), f"{out}/swipes")
    return spark.read.parquet(f"{out}/swipes").select(*ingest.INGEST_COLUMNS)


def clean_swipe_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Clean swipes that the store lacked, counted by local day, once they are added to it.

    Jobs over a range of time take the same ``store`` and then read only their days. Without it
    the job starts a new store, which lacks every swipe.
    """
    return swipes_by_day(EventStore(spark, store or run_folder(spark, "clean_swipe_store")).refresh(Tables(spark, folder).swipes))


def swipe_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t, out = Tables(spark, folder), run_folder(spark, "swipe_quarantine")
    ingest.land_quarantine(ingest.quarantined(ingest.with_validation(t.swipes)), out)
    return spark.read.parquet(out)


def event_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivered_events(Tables(spark, folder).swipes)


# --- attendance ---------------------------------------------------------------

def attendance_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: swipes to attendance records per window, written by window date."""
    return att.sync_attendance(spark, Tables(spark, folder), run_folder(spark, "attendance_records"))


def attendance_records_range(spark: SparkSession, folder: str, start: str | None = None,
                             end: str | None = None, store: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return att.range_records(_valid_between(t, start, end, store), t.persons, t.doors, start, end, out=run_folder(spark, "attendance_records_range"))


def attendance_projection(spark: SparkSession, folder: str) -> DataFrame:
    return att.projection(_cands(Tables(spark, folder)))


def cohort_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.cohort(att.attendance_records(_valid(t), t.persons, t.doors))


def min_gap_dedup(spark: SparkSession, folder: str, order: str = "desc", gap: int = 300) -> DataFrame:
    return att.min_gap_flags(_cands(Tables(spark, folder)), gap, order)


def blank_employee_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return att.blank_employee_kept(_cands(Tables(spark, folder)))


def window_summary(spark: SparkSession, folder: str, with_cohort: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    cands = _cands(t)
    records = att.finalise(att.kept_records(cands))
    return att.window_summary(cands, records, with_cohort)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return att.daily_summary(att.attendance_records(_valid(t), t.persons, t.doors))


def watchlist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for watched employees, appended to an alerts table."""
    t, out = Tables(spark, folder), run_folder(spark, "watchlist_alerts")
    att.watchlist_alerts(_cands(t), t.watchlist).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def late_event_report(spark: SparkSession, folder: str, grace_seconds: int = 0) -> DataFrame:
    return reports.late_events(_valid(Tables(spark, folder)), grace_seconds)


def attendance_backfill_merge(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Store records of swipes received by the cutoff, then merge the later ones.

    Without ``cutoff`` the job picks the instant seven days before the latest
    arrival, so that the merge has late swipes to work on.
    """
    t = Tables(spark, folder)
    if cutoff is None:
        cutoff = t.swipes.agg(iso_text(add_seconds(F.max("receivedAt"), -7 * 86400))).first()[0]
    return att.backfill_merge(spark, t, cutoff, run_folder(spark, "attendance_backfill_merge"))


def attendance_corrections(spark: SparkSession, folder: str, grace: int = 0) -> DataFrame:
    """Records the sink still lacks, and those it was sent that no longer stand, after late swipes."""
    t = Tables(spark, folder)
    valid = landed_table(_valid(t).select(*sync.SWIPE_COLUMNS, "receivedAt"), run_folder(spark, "attendance_corrections"))
    return corrections.corrections(corrections.in_late_windows(valid, grace), t.persons, t.doors)


def swipe_fate(spark: SparkSession, folder: str) -> DataFrame:
    """Why each event has an attendance record at the sink, or has none."""
    t, out = Tables(spark, folder), run_folder(spark, "swipe_fate")
    events = landed_table(fate.one_row_per_event(t.swipes).select(*sync.SWIPE_COLUMNS, "reason"), f"{out}/events")
    ledger = sync.deliver_attendance(spark, t, events.where(F.col("reason").isNull()), f"{out}/delivery", PLANNED)
    return fate.event_fates(events, ledger, t.persons, t.doors)


def onsite_stays(spark: SparkSession, folder: str) -> DataFrame:
    """When each employee came and left, as the basis for hours worked."""
    return presence.stays(landed_table(presence.gate_swipes(_cands(Tables(spark, folder))), run_folder(spark, "onsite_stays")))


def site_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """How many people are on site at the end of each window."""
    return presence.headcount(onsite_stays(spark, folder))


# --- lookups and filters --------------------------------------------------------

def person_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return person_dim(Tables(spark, folder).persons)


def person_lookup_refresh(spark: SparkSession, folder: str, cutoff: str = "2026-03-16T00:00:00+08:00") -> DataFrame:
    """The person table as of ``cutoff``, extended by the card holders it lacks, and stored."""
    t = Tables(spark, folder)
    stored = person_dim(t.persons.where(F.col("fetchedAt") <= instant(cutoff)))
    extended = people.refreshed_people(stored, people.needed_people(_valid(t), t.doors), people.looked_up(t.persons))
    return landed_table(extended, run_folder(spark, "person_lookup_refresh"))


def door_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.door_dimension(t.doors, t.door_catalogue)


def door_catalogue_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.door_catalogue_reconcile(t.doors, t.door_catalogue)


def active_door_filter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_door_list(Tables(spark, folder).doors)


def door_chunking(spark: SparkSession, folder: str) -> DataFrame:
    return door_chunks(Tables(spark, folder).doors)


def person_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_person(_valid(t), t.persons).select("eventId", "personId", "personCode", "found")


def door_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return attach_door(_valid(t), t.doors, how="left").select("eventId", "door_code", "location", "indicator")


def door_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return at_active_doors(_valid(t), t.doors).select("eventId", "door_code")


def resolved_identity_join(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    r = attach_person(_valid(t), t.persons)
    return r.select("eventId", "personId", "personName", "eventTime", "doorIndexCode",
                    F.struct(F.col("personCode"), F.col("resolvedName").alias("personName")).alias("_resolved"))


def employee_code_normalise(spark: SparkSession, folder: str) -> DataFrame:
    return reports.code_normalisation(Tables(spark, folder).persons)


def unresolved_person_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unresolved_persons(_valid(t), t.persons, t.doors)


def unknown_door_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unknown_doors(_valid(t), t.doors, t.door_catalogue)


def time_range_filter(spark: SparkSession, folder: str, start: str | None = None,
                      end: str | None = None, store: str | None = None) -> DataFrame:
    return search.in_range(_valid_between(Tables(spark, folder), start, end, store), start, end).select("eventId", "event_ts")


def event_attribute_filter(spark: SparkSession, folder: str, event_type: int = ATTENDANCE_EVENT_TYPE,
                           person_name: str | None = None, person_id: str | None = None,
                           person_code: str | None = None, temperature_status: int = -1,
                           mask_status: int = -1) -> DataFrame:
    """Swipes matching every given filter; '' and -1 mean no filter."""
    t = Tables(spark, folder)
    v = _valid(t)
    if event_type is not None and event_type != -1:
        v = v.where(F.col("eventType") == event_type)
    if person_name:
        v = v.where(F.col("personName") == person_name)
    if person_id:
        v = v.where(F.col("personId") == person_id)
    if temperature_status is not None and temperature_status != -1:
        v = v.where(F.col("temperatureStatus") == temperature_status)
    if mask_status is not None and mask_status != -1:
        v = v.where(F.col("maskStatus") == mask_status)
    if person_code:
        v = attach_person(v, t.persons).where(F.col("personCode") == person_code)
    return v.select("eventId")


def employee_search(spark: SparkSession, folder: str, term: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return search.employee_search(_valid(t), t.persons, term)


def event_search(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                 term: str | None = None, store: str | None = None) -> DataFrame:
    """One person's raw swipes in a range; hits also written as JSON to an export folder."""
    t = Tables(spark, folder)
    hits = search.event_search(_valid_between(t, start, end, store), t.persons, t.doors, start, end, term)
    out = run_folder(spark, "event_search")
    search.export_hits(spark, hits, out)
    return spark.read.json(out, schema="eventId string, personId string, personName string, "
                           "eventTime string, doorIndexCode string, eventType int, "
                           "_resolved struct<personCode:string,personName:string>") \
        .select("eventId", "personId", "personName", "eventTime", "doorIndexCode", "eventType",
                F.col("_resolved.personCode").alias("resolved_code"),
                F.col("_resolved.personName").alias("resolved_name"))


def search_export(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None,
                  term: str | None = None, store: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    hits = search.event_search(_valid_between(t, start, end, store), t.persons, t.doors, start, end, term)
    return search.export_hits(spark, hits, run_folder(spark, "search_export"))


# --- windows and paging ---------------------------------------------------------

def tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tumbling_windows(_valid(Tables(spark, folder)))


def wall_clock_logtime(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wall_clock_logtime(_valid(Tables(spark, folder)))


def iso_window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.iso_window_bounds(_valid(Tables(spark, folder)))


def global_page_numbering(spark: SparkSession, folder: str) -> DataFrame:
    t, out = Tables(spark, folder), run_folder(spark, "global_page_numbering")
    return numbered_events(_valid(t), t.doors, out=out).select("eventId", "window_start", "chunk_no", "page_no")


def source_order(spark: SparkSession, folder: str) -> DataFrame:
    t, out = Tables(spark, folder), run_folder(spark, "source_order")
    return numbered_events(_valid(t), t.doors, out=out).select("eventId", "window_start", "seq")


def page_aligned_batching(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    valid = landed_table(_valid(t).select(*sync.SWIPE_COLUMNS), run_folder(spark, "page_aligned_batching"))
    kept = att.kept_records(att.attendance_candidates(valid, t.persons, t.doors))
    return page_batches(page_survivors(numbered_events(valid, t.doors), kept))


# --- saved state ------------------------------------------------------------------

def window_state_scan(spark: SparkSession, folder: str) -> DataFrame:
    return state_src.window_state_scan(Tables(spark, folder).window_states)


def window_state_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return state_src.quarantined_states(Tables(spark, folder).window_states)


def pending_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    return state.pending_record_scan(Tables(spark, folder).window_states)


def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    return state.record_validation(Tables(spark, folder).window_states)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return state.batch_summary(Tables(spark, folder).window_states)


def batch_json_payload(spark: SparkSession, folder: str) -> DataFrame:
    return state.batch_json_payload(Tables(spark, folder).window_states)


def window_key(spark: SparkSession, folder: str) -> DataFrame:
    return state.window_keys(Tables(spark, folder).window_states)


def stale_state_files(spark: SparkSession, folder: str) -> DataFrame:
    return state.stale_state_files(Tables(spark, folder).window_states)


def state_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state.state_identity_check(t.window_states, t.doors)


def orphan_windows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state.orphan_windows(t.window_states, t.failed_windows)


# --- resending pending batches -----------------------------------------------------

def _resend(spark: SparkSession, folder: str, job: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, resend.resend_pending(spark, t.window_states, t.sink_faults, f"{run_folder(spark, job)}/ledger", PLANNED)


def batched_delivery(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger = _resend(spark, folder, "batched_delivery")
    return resend.batched_delivery(ledger)


def poison_isolation(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger = _resend(spark, folder, "poison_isolation")
    return resend.poison_isolation(ledger)


def batch_verdict(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger = _resend(spark, folder, "batch_verdict")
    return resend.batch_verdict(ledger)


def dead_letter_sink(spark: SparkSession, folder: str) -> DataFrame:
    _, ledger = _resend(spark, folder, "dead_letter_sink")
    return resend.append_dead_letters(spark, resend.dead_letters(ledger),
                                      f"{run_folder(spark, 'dead_letter_sink')}/dead_letters")


def delivery_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Settled page per document after resending; settled documents are written back."""
    t, ledger = _resend(spark, folder, "delivery_progress")
    progress = resend.delivery_progress(t.window_states, resend.batch_verdict(ledger))
    out = run_folder(spark, "delivery_progress")
    resend.settled_states(progress).write.mode("overwrite").parquet(f"{out}/window_states")
    return progress.select("file_name", "page", "verdict", "new_page", "done")


def failed_window_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Queue plus windows whose pending batch is an outage; the merged queue is written back."""
    t, ledger = _resend(spark, folder, "failed_window_merge")
    new = resend.outage_windows(resend.batch_verdict(ledger), t.window_states)
    out = run_folder(spark, "failed_window_merge")
    retry.merge_failed(t.failed_windows, new).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pending_triage(spark: SparkSession, folder: str, send: bool = False, force: bool = False,
                   lists: str | None = None, sender: Sender = PLANNED) -> DataFrame:
    """Defects of every pending record, and with ``send`` whether the sink takes it alone.

    ``lists`` names ``*.json`` files, or a folder of them, that hold bare arrays of records; these are then
    examined instead of the saved states, and have no state to settle.
    """
    t, states = Tables(spark, folder), None
    if lists:
        files = spark.read.text(lists, wholetext=True)
        states = state_src.listed_records(files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))
    out = run_folder(spark, "pending_triage") if send else None
    return resend.pending_triage(spark, states or t.window_states, t.sink_faults, sender if send else None, out, force, settle=not lists)


def triage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return resend.triage_summary(pending_triage(spark, folder, send=True))


# --- retry queue ------------------------------------------------------------------

def failed_window_retry(spark: SparkSession, folder: str, limit: int = RETRY_LIMIT) -> DataFrame:
    """One retry round; the queue without recovered and given-up windows is written back."""
    t = Tables(spark, folder)
    q = retry.queue(t.failed_windows)
    result = retry.retry_round(q, retry.rerun_outcomes(q, t.sink_faults), limit)
    out = run_folder(spark, "failed_window_retry")
    result.where(F.col("status") == "queued").select("start", "end", "attempts") \
        .write.mode("overwrite").parquet(out)
    return result


def retry_rounds_to_settle(spark: SparkSession, folder: str, limit: int = RETRY_LIMIT) -> DataFrame:
    t = Tables(spark, folder)
    q = retry.queue(t.failed_windows)
    return retry.rounds_to_settle(q, retry.rerun_outcomes(q, t.sink_faults), limit)


def failure_alerts(spark: SparkSession, folder: str, limit: int = RETRY_LIMIT) -> DataFrame:
    t, ledger = _resend(spark, folder, "failure_alerts")
    q = retry.queue(t.failed_windows)
    rounds = retry.retry_round(q, retry.rerun_outcomes(q, t.sink_faults), limit)
    return retry.failure_alerts(resend.batch_verdict(ledger), t.page_responses, rounds)


# --- paged source -------------------------------------------------------------------

def page_response_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Events of successful pages; failed and unreadable pages go to side outputs."""
    pages = Tables(spark, folder).page_responses
    out = run_folder(spark, "page_response_flatten")
    page_src.failed_pages(pages).write.mode("overwrite").parquet(f"{out}/failed_pages")
    page_src.unreadable_pages(pages).write.mode("overwrite").parquet(f"{out}/unreadable_pages")
    return page_src.flatten_pages(pages)


def paged_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    return page_src.scan_pages(Tables(spark, folder).page_responses)


def page_gap_check(spark: SparkSession, folder: str) -> DataFrame:
    return page_src.page_gaps(Tables(spark, folder).page_responses)


def landed_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of landed pages; invalid events and windows that could not be read to their end go to side outputs."""
    t, out = Tables(spark, folder), run_folder(spark, "landed_page_records")
    plan = landed_table(landed.reading_plan(t.page_responses), f"{out}/plan")
    landed.broken_windows(plan).write.parquet(f"{out}/broken_windows")
    events = landed_table(landed.read_events(plan), f"{out}/events")
    events.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return landed.landed_records(events, t.persons, t.doors)


def source_page_landing(spark: SparkSession, folder: str, fetch: fetching.Fetch | None = None) -> DataFrame:
    """Every source page of every window with swipes; without ``fetch``, stored swipes stand in for the source."""
    t, out = Tables(spark, folder), run_folder(spark, "source_page_landing")
    valid = landed_table(_valid(t), f"{out}/swipes")
    windows = valid.select(window_floor(F.col("event_ts")).alias("window_start")).distinct()
    pages = fetching.landed_pages(windows, t.doors, fetch or fetching.from_swipes(valid, t.doors), out)
    return pages.select("window_start", "chunk_no", "page_no", "doors", "total", F.col("events.eventId").alias("event_ids"))


# --- delivery, resume and scheduling -------------------------------------------------

# A site that reports only some employees names the start of their codes as ``group``, such as "FW-".

def attendance_delivery(spark: SparkSession, folder: str, group: str | None = None, sender: Sender = PLANNED) -> DataFrame:
    """Every window's records sent in page-aligned batches; the delivery ledger read back."""
    t, out = Tables(spark, folder), run_folder(spark, "attendance_delivery")
    return sync.deliver_attendance(spark, t, landed_table(_valid(t).select(*sync.SWIPE_COLUMNS), f"{out}/swipes"), out, sender, group=group)


def dead_letter_repair(spark: SparkSession, folder: str, cutoff: str = "2026-03-16T00:00:00+08:00") -> DataFrame:
    """Records that were refused with the people known at ``cutoff``, completed with those known now and sent again."""
    t, out = Tables(spark, folder), run_folder(spark, "dead_letter_repair")
    valid = landed_table(_valid(t).select(*sync.SWIPE_COLUMNS), f"{out}/swipes")
    ledger = sync.deliver_attendance(spark, t, valid, out, PLANNED, persons=t.persons.where(F.col("fetchedAt") <= instant(cutoff)))
    repaired = landed_table(repair.completed(ledger, valid, t.persons), f"{out}/repaired")
    repair.send_completed(repaired, t.sink_faults, f"{out}/ledger", PLANNED)
    repair.left_over(repaired).write.parquet(f"{out}/dead_letters_left")
    return repaired.select(*att.RECORD_COLUMNS, "status")


def sync_restart_resume(spark: SparkSession, folder: str, group: str | None = None, sender: Sender = PLANNED) -> DataFrame:
    """Every saved window resumed: pending batch first, then later pages."""
    t = Tables(spark, folder)
    return sync.resume_windows(spark, t, _valid(t), run_folder(spark, "sync_restart_resume"), sender, group=group)


def window_rerun(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None, reset: bool = False,
                 group: str | None = None, store: str | None = None, sender: Sender = PLANNED) -> DataFrame:
    """The windows from ``start`` to ``end``, or all with saved progress, run again, and how each ended.

    They go on where they stopped, or with ``reset`` from page 1. How far they got is saved in
    ``store``, the folder that the next run takes it from; without it the run starts a new one.
    """
    t, out = Tables(spark, folder), run_folder(spark, "window_rerun")
    states = VersionedTables(spark, store or f"{out}/store")
    windows = rerun.saved_windows(states.read("states", t.sync_states)) if start is None else rerun.windows_between(spark, start, end)
    return rerun.rerun_windows(spark, t, _valid(t), out, states, windows, sender, reset, group)


def failed_window_resync(spark: SparkSession, folder: str, limit: int = RETRY_LIMIT, store: str | None = None,
                         group: str | None = None, sender: Sender = PLANNED) -> DataFrame:
    """Every queued window synced again from its saved progress, and how the queue was settled.

    ``store`` is the folder where queue and states are kept from round to round; without it the
    round starts a new one.
    """
    t, out = Tables(spark, folder), run_folder(spark, "failed_window_resync")
    return resync.resync_failed(spark, t, _valid(t), out, VersionedTables(spark, store or f"{out}/store"), sender, limit, group)


def orphan_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with unfinished state that are not queued for retry, finished from where they stopped."""
    t = Tables(spark, folder)
    orphans = state.orphan_windows(t.window_states, t.failed_windows)
    return sync.resume_windows(spark, t, _valid(t), run_folder(spark, "orphan_recovery"), PLANNED, only=orphans)


def pending_first_union(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sync.pending_first(_valid(t), t.persons, t.doors, t.window_states, out=run_folder(spark, "pending_first_union"))


def undelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sync.undelivered(_valid(t), t.doors, t.window_states)


def scheduled_window_sync(spark: SparkSession, folder: str, now: str | None = None,
                          out: str | None = None, store: str | None = None, group: str | None = None,
                          sender: Sender = PLANNED) -> DataFrame:
    """One tick; without ``now``, the tick right after the latest window of the data.

    ``out`` is the folder with the ledger of all ticks; without it the tick starts a new one.
    With ``store`` the tick reads only the days of the windows that it sends.
    """
    t = Tables(spark, folder)
    valid = _valid_between(t, None, None, store)
    if now is None:
        now = valid.agg(iso_text(add_seconds(window_floor(F.max("event_ts")), 1800))).first()[0]
    return sync.tick(spark, t, valid, now, out or run_folder(spark, "scheduled_window_sync"), sender, group=group)


