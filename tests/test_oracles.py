"""Every query with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from gatehouse import jobs
from gatehouse.oracles import ORACLE_SQL
from tests.compare import diff, duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, root, folder, name):
    path = f"{root}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(duck(path), ORACLE_SQL[name])
    assert got == want, diff(got, want)
