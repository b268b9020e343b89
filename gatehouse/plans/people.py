"""Keeping the stored person table complete without asking for anybody twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import ATTENDANCE_EVENT_TYPE
from gatehouse.operators.lookups import at_active_doors, person_dimension

# Takes a table of distinct ``personId`` and returns the responses to them: personId, personCode,
# personName and code. An id without a response counts as a failed lookup.
Lookup = Callable[[DataFrame], DataFrame]


def needed_people(valid: DataFrame, doors: DataFrame, event_type: int = ATTENDANCE_EVENT_TYPE) -> DataFrame:
    """Distinct ids of the card holders that attendance needs."""
    return at_active_doors(valid.where(F.col("eventType") == event_type), doors).select("personId").distinct()


def looked_up(responses: DataFrame) -> Lookup:
    """A lookup that answers from a table of responses."""
    return lambda ids: responses.join(ids, "personId", "left_semi")


def refreshed_people(stored: DataFrame, needed: DataFrame, lookup: Lookup) -> DataFrame:
    """The person table ``stored`` with the ``needed`` people it lacks, and ``looked_up`` for those.

    Only ids that are not stored are handed to ``lookup``, each of them once. Failed lookups are
    stored too, with blanks, so a second run asks for nothing.
    """
    missing = needed.join(stored, "personId", "left_anti")
    answers = person_dimension(lookup(missing))
    new = missing.join(answers, "personId", "left").select(
        "personId", *[F.coalesce(c, F.lit("")).alias(c) for c in ("personCode", "personName")],
        F.coalesce("found", F.lit(False)).alias("found"), F.lit(True).alias("looked_up"))
    return stored.select("personId", "personCode", "personName", "found", F.lit(False).alias("looked_up")).unionByName(new)
