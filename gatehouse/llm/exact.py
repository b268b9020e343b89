"""Exact duplicates of whole texts, found by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

PREFIX_CHARS = 256


def exact_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty. Returns doc_id, keep_id, group_size, kept and text_sha256.

    The texts are read once and never shuffled. Groups are refined on what that
    scan measured: texts of a length nobody else has drop out first, then those
    with a prefix of their own, and only the rest are grouped by the digest of
    the whole text. The groups are aggregated and stored before they are joined back:
    a join of two stored tables can be split where a third of all documents share
    one length, prefix or text.

    Of equal texts the largest doc_id stays; a null doc_id is smaller than any
    other. Of rows that repeat both doc_id and text, one stays. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = stored(docs.select(
        "doc_id",
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix"),
        F.sha2(text, 256).alias("text_sha256"),
    ), "exact-measured")

    def shared(rows: DataFrame, *keys: str) -> DataFrame:
        repeated = stored(rows.groupBy(*keys).count().where("count > 1").select(*keys), "exact-repeated")
        return rows.join(repeated, list(keys), "left_semi")

    survivors = shared(shared(measured, "n_bytes"), "n_bytes", "prefix")
    groups = stored(survivors.groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "exact-shared")
    rows = measured.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("repeats"))
    found = F.col("group_size").isNotNull()
    return (rows.join(groups, "text_sha256", "left")
            .withColumn("keep_id", F.when(found, F.col("keep_id")).otherwise(F.col("doc_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each group of equal texts.

    Rows leave by an anti-join with the dropped documents. Only where the row that
    stays is itself repeated are its rows compared, so other texts are not regrouped.
    """
    found = stored(exact_copies(docs), "exact-groups")
    key = [F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("digest_"), F.col("doc_id").alias("id_")]
    dropped = found.where("not kept").select(F.col("text_sha256").alias("d"), F.col("doc_id").alias("i"))
    again = dropped.join(found.where("kept").select(F.col("text_sha256").alias("kd"), F.col("doc_id").alias("ki")),
                         (F.col("d") == F.col("kd")) & F.col("i").eqNullSafe(F.col("ki")), "left_semi").distinct()
    # Packed, so that no column of the documents can be taken for one of these.
    rows = docs.select(F.struct("*").alias("row"), *key)
    same = (F.col("digest_") == F.col("d")) & F.col("id_").eqNullSafe(F.col("i"))
    single = rows.join(dropped, same, "left_anti")
    repeated = rows.join(again, same, "left_semi").dropDuplicates(["digest_", "id_"])
    return single.unionByName(repeated).select("row.*")
