"""Employee-code and door-code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.config import CODE_PREFIX, COHORT_PREFIX

# A door code is an optional sign and digits, with surrounding white space.
DOOR_CODE_PATTERN = r"^\s*([+-]?\d+)\s*\z"


def door_code(c: Column) -> Column:
    """Integer door code, or null when the text is not a sign and digits fitting an int."""
    digits = F.regexp_extract(c, DOOR_CODE_PATTERN, 1)
    return F.when(F.coalesce(c.rlike(DOOR_CODE_PATTERN), F.lit(False)), digits.try_cast("int"))


def normalise_code(c: Column, prefix: str = CODE_PREFIX, replacement: str = COHORT_PREFIX) -> Column:
    """Replace a leading ``prefix`` once by ``replacement`` ('FW-1' becomes 'FW--1').

    Case and white space matter; applying it twice differs from once.
    """
    return F.when(c.startswith(prefix),
                  F.concat(F.lit(replacement), F.substring(c, len(prefix) + 1, 1 << 30))).otherwise(c)


def blank(c: Column) -> Column:
    """True when a text value is missing, null or ''."""
    return F.coalesce(c, F.lit("")) == ""
