"""Tables written between the steps of an operator.

A table in the shared folder cuts the plan behind it, so a lost executor only
costs the step that was running, and a step that reads its input twice does not
compute it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import run_folder

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared one, and read back.

    What the step has shuffled is deleted as soon as its table is complete, so a job
    of many steps needs the disk of its largest one.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_stored_order(rows: DataFrame, into: str = "position") -> DataFrame:
    """``rows``, read from a table that Spark wrote, with each row's place in it, from 0, in a new column ``into``.

    Spark reads large files first, so the order of a sorted table is only in the
    numbers of its files and in the place of each row in its file. The window runs
    over one row for each file.
    """
    name = F.col("_metadata.file_name")
    number = [F.regexp_extract("file_", pattern, 1).cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.select(name.alias("file_")).groupBy("file_").count()
             .select("file_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before_")))
    kept = [c for c in rows.columns if c != into]
    return (rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), name.alias("name_"), F.col("_metadata.row_index").alias("row_"))
            .join(F.broadcast(files), F.col("name_") == F.col("file_"))
            .select("row.*", (F.col("before_") + F.col("row_")).alias(into)))
