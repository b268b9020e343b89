"""JSON text exactly as the sink and the state files write it.

Python's ``json.dumps`` escaping (non-ASCII as \\u escapes, ': ' and ', '
separators) has no native Spark equivalent, so string literals are quoted by a
small vectorised pandas UDF; the surrounding text is built with native
expressions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def json_quote(values: pd.Series) -> pd.Series:
    """JSON literal of each string ('null' for null), non-ASCII escaped."""
    return values.map(lambda v: json.dumps(v) if isinstance(v, str) else "null")


@F.pandas_udf(T.StringType())
def json_quote_list(values: pd.Series) -> pd.Series:
    """JSON array text of each string array, items joined by ', '."""
    def render(arr):
        if arr is None:
            return "null"
        return "[" + ", ".join(json.dumps(x) if isinstance(x, str) else "null" for x in arr) + "]"
    return values.map(render)


def json_member(name: str, value_text: Column) -> Column:
    """'"name": <value_text>'."""
    return F.concat(F.lit(json.dumps(name) + ": "), value_text)


def json_object(*members: Column) -> Column:
    """'{' + members joined by ', ' + '}'."""
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))


def holds_object(text: Column, field: str = "") -> Column:
    """Whether ``text`` is one complete JSON document and an object, or has one in ``field``; false for null.

    JSON parsing stops after the first value. Parsed as a member of an enclosing
    object with a mark behind it, text that goes on after the value is found out.
    """
    enclosed = F.concat(F.lit('{"value":'), text, F.lit(',"end":1}'))
    parsed = F.try_parse_json(enclosed)
    whole = (F.size(F.json_object_keys(enclosed)) == 2) & F.try_variant_get(parsed, "$.end", "int").isNotNull()
    part = F.try_variant_get(parsed, "$.value" + (f".{field}" if field else ""), "variant")
    return F.coalesce(whole & F.schema_of_variant(part).startswith("OBJECT"), F.lit(False))
