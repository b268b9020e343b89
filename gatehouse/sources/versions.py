"""Tables that change together: a run either replaces all of them or none.

Every commit writes its tables to new folders and then adds one row to the table of commits,
which Spark appends as a single file. Readers take the newest version listed there, so a run
that stops halfway leaves the version before it in place, whole and readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "version long, folder string"


class VersionedTables:
    """The tables below the shared folder ``path``. One run at a time may commit to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def latest(self) -> tuple[int, str | None]:
        """Number and folder of the newest version; 0 and None before the first commit."""
        try:
            commits = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        row = commits.orderBy(F.desc("version")).first()
        return (row["version"], row["folder"]) if row else (0, None)

    def read(self, name: str, otherwise: DataFrame) -> DataFrame:
        """Table ``name`` of the newest version, with the columns of ``otherwise``, which is taken before the first commit."""
        _, folder = self.latest()
        return self.spark.read.schema(otherwise.schema).parquet(f"{self.path}/{folder}/{name}") if folder else otherwise

    def commit(self, tables: Mapping[str, DataFrame]) -> int:
        """Make ``tables`` the new version and return its number. They may be computed from the version before."""
        version, folder = self.latest()[0] + 1, uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{folder}/{name}")
        self.spark.createDataFrame([(version, folder)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return version
