"""Explicit schemas of the landed tables and a reader that applies them.

Every table is read with its declared schema so that no job depends on
schema inference, and so that column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SWIPES = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("personId", T.StringType()),
    T.StructField("personName", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("doorIndexCode", T.StringType()),
    T.StructField("eventType", T.IntegerType()),
    T.StructField("temperatureStatus", T.IntegerType()),
    T.StructField("maskStatus", T.IntegerType()),
    T.StructField("receivedAt", T.TimestampType()),
])

PERSONS = T.StructType([
    T.StructField("personId", T.StringType()),
    T.StructField("personCode", T.StringType()),
    T.StructField("personName", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("fetchedAt", T.TimestampType()),
])

PAGE_RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WINDOW_STATES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

FAILED_WINDOWS = T.StructType([
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

DOORS = T.StructType([
    T.StructField("door_id", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("doorName", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
])

DOOR_CATALOGUE = T.StructType([
    T.StructField("doorIndexCode", T.IntegerType()),
    T.StructField("acsDevIndexCode", T.IntegerType()),
    T.StructField("regionIndexCode", T.IntegerType()),
    T.StructField("doorNo", T.IntegerType()),
    T.StructField("doorName", T.StringType()),
    T.StructField("doorState", T.IntegerType()),
    T.StructField("doorOutState", T.IntegerType()),
])

SINK_FAULTS = T.StructType([
    T.StructField("window_start", T.StringType()),
    T.StructField("fault", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("employee_no", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS = {
    "swipes": SWIPES,
    "persons": PERSONS,
    "page_responses": PAGE_RESPONSES,
    "window_states": WINDOW_STATES,
    "sync_states": WINDOW_STATES,
    "failed_windows": FAILED_WINDOWS,
    "doors": DOORS,
    "door_catalogue": DOOR_CATALOGUE,
    "sink_faults": SINK_FAULTS,
    "watchlist": WATCHLIST,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).swipes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


# Landed clean swipes (the output of the ingest jobs), partitioned by event_date.
CLEAN_SWIPES = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("personId", T.StringType()),
    T.StructField("personName", T.StringType()),
    T.StructField("door_code", T.IntegerType()),
    T.StructField("eventType", T.IntegerType()),
    T.StructField("temperatureStatus", T.IntegerType()),
    T.StructField("maskStatus", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("wall_clock", T.TimestampNTZType()),
    T.StructField("receivedAt", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])


def read_stream(spark: SparkSession, path: str, schema: T.StructType = SWIPES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, with an explicit schema.

    Files are taken oldest first; ``max_files_per_trigger`` caps each
    micro-batch, so files landed in arrival order are processed in that order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
