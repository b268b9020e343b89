"""gatehouse: door-access swipes to attendance records on Spark.

The package turns raw door swipes into clean attendance records, in batch and
with Structured Streaming: it validates and de-duplicates swipes, joins them to
person and door lookups, suppresses repeat swipes, normalises employee codes,
packs records into page-aligned sink batches, delivers them with retries and
per-record isolation, and reports on windows, days, pending state and retries.

Subpackages:
    sources    explicit-schema readers for the landed tables and documents
    functions  column expressions (time parsing, codes, keys, JSON text)
    operators  DataFrame -> DataFrame building blocks (joins, dedup, paging,
               delivery, retries)
    plans      end-to-end jobs assembled from the operators
    streaming  Structured Streaming versions of the ingest and sync jobs
"""

from gatehouse.config import SyncSettings

__all__ = ["SyncSettings"]
