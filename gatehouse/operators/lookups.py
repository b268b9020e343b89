"""Person and door lookups and the joins that attach them to swipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import ACTIVE_DOOR_TYPE, DOORS_PER_CHUNK
from gatehouse.operators.broadcast import bounded_broadcast


def person_dimension(persons: DataFrame) -> DataFrame:
    """One row per person response; blank code and name for failed lookups."""
    found = F.col("code") == "0"
    return persons.select(
        "personId",
        F.when(found, F.coalesce("personCode", F.lit(""))).otherwise(F.lit("")).alias("personCode"),
        F.when(found, F.coalesce("personName", F.lit(""))).otherwise(F.lit("")).alias("personName"),
        F.coalesce(found, F.lit(False)).alias("found"))


def resolved_persons(persons: DataFrame) -> DataFrame:
    """Successful lookups only: personId, personCode, personName (nulls as '')."""
    return (persons.where(F.col("code") == "0")
            .select("personId",
                    F.coalesce("personCode", F.lit("")).alias("personCode"),
                    F.coalesce("personName", F.lit("")).alias("personName")))


def attach_person(swipes: DataFrame, persons: DataFrame) -> DataFrame:
    """Left join on personId adding ``personCode``/``resolvedName`` ('' on a miss) and ``found``."""
    p = bounded_broadcast(resolved_persons(persons)
                          .withColumnRenamed("personName", "resolvedName")
                          .withColumn("_found", F.lit(True)))
    return (swipes.join(p, "personId", "left")
            .withColumn("personCode", F.coalesce("personCode", F.lit("")))
            .withColumn("resolvedName", F.coalesce("resolvedName", F.lit("")))
            .withColumn("found", F.coalesce("_found", F.lit(False)))
            .drop("_found"))


def active_doors(doors: DataFrame, door_type: str = ACTIVE_DOOR_TYPE) -> DataFrame:
    """Doors whose type is exactly ``door_type`` (case and white space matter)."""
    return doors.where(F.col("type") == door_type)


def door_chunks(doors: DataFrame, per_chunk: int = DOORS_PER_CHUNK) -> DataFrame:
    """Active doors ranked by ordinal from 0; ``chunk_no`` is rank // per_chunk.

    The door list is a small, fixed dimension, so its single-partition ranking
    is cheap.
    """
    rank = F.row_number().over(Window.orderBy("ordinal", "door_id")) - 1
    return (active_doors(doors)
            .select("door_id", "ordinal", F.floor(rank / per_chunk).cast("int").alias("chunk_no")))


def attach_door(swipes: DataFrame, doors: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``door_code = door_id`` adding ``location`` and ``indicator``.

    With ``how='left'`` unknown doors keep their swipe with blanks; with
    ``how='inner'`` only swipes at the given doors remain (a semi join that
    also carries the door's attributes).
    """
    d = bounded_broadcast(doors.select(
        F.col("door_id").alias("_door_id"),
        F.col("doorName").alias("location"),
        F.coalesce("indicator", F.lit("")).alias("indicator")))
    out = swipes.join(d, swipes["door_code"] == d["_door_id"], how).drop("_door_id")
    if how == "left":
        out = (out.withColumn("location", F.coalesce("location", F.lit("")))
               .withColumn("indicator", F.coalesce("indicator", F.lit(""))))
    return out


def at_active_doors(swipes: DataFrame, doors: DataFrame) -> DataFrame:
    """Swipes whose door code is the id of an active door."""
    ids = bounded_broadcast(active_doors(doors).select(F.col("door_id").alias("_door_id")))
    return swipes.join(ids, swipes["door_code"] == ids["_door_id"], "left_semi")


# Reference SQL (DuckDB) for the lookups; valid swipes come from the ingest CTE.
PERSON_DIMENSION_SQL = """
SELECT personId,
  CASE WHEN code = '0' THEN coalesce(personCode, '') ELSE '' END AS personCode,
  CASE WHEN code = '0' THEN coalesce(personName, '') ELSE '' END AS personName,
  code = '0' AS found
FROM persons"""

DOOR_CHUNKING_SQL = """
SELECT door_id, ordinal, ((row_number() OVER (ORDER BY ordinal, door_id) - 1) // 10)::INT AS chunk_no
FROM doors WHERE type = 'Door'"""


def _valid_sql(select: str) -> str:
    from gatehouse.operators.ingest import VALID_SWIPES_CTE
    return "WITH" + VALID_SWIPES_CTE + select


PERSON_LOOKUP_JOIN_SQL = _valid_sql("""
SELECT v.eventId, v.personId, coalesce(p.personCode, '') AS personCode, p.personId IS NOT NULL AS found
FROM valid v LEFT JOIN (SELECT * FROM persons WHERE code = '0') p ON v.personId = p.personId""")

DOOR_LOOKUP_JOIN_SQL = _valid_sql("""
SELECT v.eventId, v.door_code, coalesce(d.doorName, '') AS location, coalesce(d.indicator, '') AS indicator
FROM valid v LEFT JOIN doors d ON v.door_code = d.door_id""")

DOOR_SEMI_JOIN_SQL = _valid_sql("""
SELECT eventId, door_code FROM valid WHERE door_code IN (SELECT door_id FROM doors WHERE type = 'Door')""")

RESOLVED_IDENTITY_JOIN_SQL = _valid_sql("""
SELECT v.eventId, v.personId, v.personName, v.eventTime, v.doorIndexCode,
  {'personCode': coalesce(p.personCode, ''), 'personName': coalesce(p.personName, '')} AS _resolved
FROM valid v LEFT JOIN (SELECT * FROM persons WHERE code = '0') p ON v.personId = p.personId""")
