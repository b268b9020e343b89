"""Window identity key: names a window's state file and joins it to the ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.jsontext import json_member, json_object, json_quote, json_quote_list


def identity_json(start: Column, end: Column, doors: Column, event_type: Column) -> Column:
    """Identity as key-sorted JSON text with ': ' and ', ' separators.

    Doors are sorted as text; strings are JSON-escaped with non-ASCII as \\u
    escapes; the event type is written as an integer.
    """
    return json_object(
        json_member("doors", json_quote_list(F.array_sort(doors))),
        json_member("end", json_quote(end)),
        json_member("event_type", F.coalesce(event_type.cast("string"), F.lit("null"))),
        json_member("start", json_quote(start)))


def window_key(start: Column, end: Column, doors: Column, event_type: Column) -> Column:
    """First 16 hex digits of the SHA-1 of the identity JSON (UTF-8)."""
    return F.substring(F.sha1(F.encode(identity_json(start, end, doors, event_type), "UTF-8")), 1, 16)
