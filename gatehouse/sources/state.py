"""Saved window-state documents read as a table.

A state document is one JSON object per file::

    {"query": {"start", "end", "doors", "event_type"}, "page": int,
     "pending": {"pages": [int], "records": [record, ...]} | null}

``page`` is the window's last delivered page and ``pending`` the batch that
failed to deliver. Only files named ``*.json`` holding a JSON object with a
``query`` object are usable state; the rest are listed with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.jsontext import holds_object

RECORD = T.StructType([T.StructField(n, T.StringType()) for n in
                       ("employee_no", "logtime", "indicator", "location", "remarks")])

QUERY = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("doors", T.ArrayType(T.StringType())),
    T.StructField("event_type", T.IntegerType()),
])

STATE = T.StructType([
    T.StructField("query", QUERY),
    T.StructField("page", T.IntegerType()),
    T.StructField("pending", T.StructType([
        T.StructField("pages", T.ArrayType(T.IntegerType())),
        T.StructField("records", T.ArrayType(RECORD)),
    ])),
])

SCAN_COLUMNS = ["file_name", "start", "end", "doors", "event_type", "page", "pending_pages",
                "pending_records"]


def classified(states: DataFrame) -> DataFrame:
    """All state rows with the parsed document ``doc`` and ``reason`` (null when usable)."""
    content = F.col("content")
    reason = (F.when(~F.col("file_name").endswith(".json"), F.lit("not_json_name"))
              .when(~holds_object(content), F.lit("corrupt"))
              .when(~holds_object(content, "query"), F.lit("no_query")))
    return states.withColumn("reason", reason).withColumn("doc", F.from_json(content, STATE))


def quarantined_states(states: DataFrame) -> DataFrame:
    """State rows the scan skips, with the first reason."""
    return classified(states).where(F.col("reason").isNotNull()).select("file_name", "reason", "modified_at")


def _flat(docs: DataFrame) -> DataFrame:
    return docs.select(
        "file_name", "modified_at",
        F.col("doc.query.start").alias("start"),
        F.col("doc.query.end").alias("end"),
        F.col("doc.query.doors").alias("doors"),
        F.col("doc.query.event_type").alias("event_type"),
        F.col("doc.query").isNotNull().alias("has_query"),
        F.coalesce(F.col("doc.page"), F.lit(0)).alias("page"),
        F.coalesce(F.col("doc.pending.pages"), F.array().cast("array<int>")).alias("pending_pages"),
        F.coalesce(F.col("doc.pending.records"), F.array().cast(T.ArrayType(RECORD))).alias("records"),
    ).withColumn("pending_records", F.size("records"))


def state_table(states: DataFrame) -> DataFrame:
    """Usable documents, one row each, with the parsed members and ``records``."""
    return _flat(classified(states).where(F.col("reason").isNull()))


def window_state_scan(states: DataFrame) -> DataFrame:
    return state_table(states).select(*SCAN_COLUMNS)


def listed_records(files: DataFrame) -> DataFrame:
    """State documents without a query for ``files`` (``file_name``, ``content``) that hold a bare JSON array of records."""
    return files.select("file_name", F.concat(F.lit('{"pending":{"pages":[],"records":'), "content", F.lit("}}")).alias("content"),
                        F.lit(None).cast("timestamp").alias("modified_at"))


def pending_batches(states: DataFrame, require_query: bool = True) -> DataFrame:
    """Documents holding a non-empty pending batch.

    Without ``require_query`` any ``*.json`` file holding a JSON object counts
    (the triage tool looks at every stuck batch, with or without a query).
    """
    c = classified(states)
    if require_query:
        c = c.where(F.col("reason").isNull())
    else:
        c = c.where(F.col("reason").isNull() | (F.col("reason") == "no_query"))
    return _flat(c).where(F.col("pending_records") > 0)


def pending_records(batches: DataFrame) -> DataFrame:
    """One row per pending record with its 1-based ``position``."""
    return batches.select(
        "file_name", "start", "end", "page", "pending_pages", "has_query",
        F.posexplode("records").alias("_pos", "_r")
    ).select("file_name", "start", "end", "page", "has_query",
             (F.col("_pos") + 1).alias("position"),
             F.col("pending_pages").alias("pages"),
             *[F.col(f"_r.{f.name}").alias(f.name) for f in RECORD.fields])


# Reference SQL (DuckDB) for the state scan; strict JSON validity.
_STATE_DOCS = """
WITH docs AS (
  SELECT file_name, content, modified_at,
    ends_with(file_name, '.json') AS json_name,
    coalesce(json_valid(content) AND json_type(content) = 'OBJECT', false) AS is_object
  FROM window_states),
usable AS (
  SELECT * FROM docs
  WHERE json_name AND is_object AND coalesce(json_type(content, '$.query') = 'OBJECT', false))"""

WINDOW_STATE_SCAN_SQL = _STATE_DOCS + """
SELECT file_name, content->>'$.query.start' AS start, content->>'$.query.end' AS "end",
  CAST(json_extract(content, '$.query.doors') AS VARCHAR[]) AS doors,
  CAST(content->>'$.query.event_type' AS INTEGER) AS event_type,
  coalesce(CAST(content->>'$.page' AS INTEGER), 0) AS page,
  coalesce(CAST(json_extract(content, '$.pending.pages') AS INTEGER[]), []) AS pending_pages,
  coalesce(CAST(json_array_length(content, '$.pending.records') AS INTEGER), 0) AS pending_records
FROM usable"""

WINDOW_STATE_QUARANTINE_SQL = _STATE_DOCS + """
SELECT file_name,
  CASE WHEN NOT json_name THEN 'not_json_name' WHEN NOT is_object THEN 'corrupt' ELSE 'no_query' END AS reason,
  modified_at
FROM docs WHERE file_name NOT IN (SELECT file_name FROM usable)"""

_PENDING = _STATE_DOCS + """,
batches AS (
  SELECT * FROM docs WHERE json_name AND is_object
    AND coalesce(json_array_length(content, '$.pending.records'), 0) > 0),
recs AS (
  SELECT file_name, content, i + 1 AS position,
    json_extract(content, '$.pending.records[' || i || ']') AS r
  FROM batches, range(CAST(json_array_length(content, '$.pending.records') AS BIGINT)) t(i))"""

PENDING_RECORD_SCAN_SQL = _PENDING + """
SELECT file_name, CAST(position AS INTEGER) AS position,
  coalesce(CAST(json_extract(content, '$.pending.pages') AS INTEGER[]), []) AS pages,
  r->>'$.employee_no' AS employee_no, r->>'$.logtime' AS logtime, r->>'$.indicator' AS indicator,
  r->>'$.location' AS location, r->>'$.remarks' AS remarks
FROM recs"""

RECORD_VALIDATION_SQL = _PENDING + r"""
SELECT file_name, CAST(position AS INTEGER) AS position,
  list_filter([
    CASE WHEN coalesce(r->>'$.employee_no', '') = '' THEN 'empty employee_no' END,
    CASE WHEN NOT coalesce(regexp_full_match(r->>'$.logtime', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
         THEN 'bad logtime' END,
    CASE WHEN coalesce(r->>'$.location', '') = '' THEN 'empty location' END], lambda x: x IS NOT NULL) AS issues
FROM recs"""

ORPHAN_WINDOWS_SQL = _STATE_DOCS + """
SELECT file_name, content->>'$.query.start' AS start, content->>'$.query.end' AS "end",
  coalesce(CAST(content->>'$.page' AS INTEGER), 0) AS page
FROM usable u
WHERE NOT EXISTS (SELECT 1 FROM failed_windows f
                  WHERE f.start = u.content->>'$.query.start' AND f."end" = u.content->>'$.query.end')"""
