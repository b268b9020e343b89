"""Documents to an encoded training mix, one stored stage after another."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.bpe import verified
from gatehouse.llm.exact import without_exact_copies
from gatehouse.llm.mixing import training_order
from gatehouse.llm.simhash import without_near_copies
from gatehouse.llm.store import in_stored_order, stored
from gatehouse.llm.toxicity import scored, trained

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Documents with this score or more are left out.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = scored(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return score.where(F.col("toxicity") < TOXIC).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix in training order; a document taken twice is there twice."""
    return training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, whether they decode to its text again, and its ``position`` in the order of training."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return verified(in_stored_order(docs).select("position", "doc_id", "lang", "source", "text"), vocabulary).select(
        "position", "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "exact")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; each result is written and read back for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
