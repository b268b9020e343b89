"""Text preparation jobs over a folder of tables: (spark, folder) to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.bpe import decoded, encoded
from gatehouse.llm.embeddings import near_vectors
from gatehouse.llm.exact import exact_copies
from gatehouse.llm.extraction import with_main_text
from gatehouse.llm.mixing import mixed_documents
from gatehouse.llm.credentials import secrets
from gatehouse.llm.passages import repeated_passages
from gatehouse.llm.ranking import ranked
from gatehouse.llm.repeats import without_repeated_bytes
from gatehouse.llm.simhash import near_copies
from gatehouse.llm.toxicity import held_out, scored, trained
from gatehouse.llm.urls import judged


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    ``vocabulary`` is a byte-level BPE file, by default the 50k one in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encoded(docs, path).select("doc_id", "token_ids")
    return decoded(coded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    return mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links, component and the row that stays, for every embedding."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and decision for every document, from the labels of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind and listed by place."""
    found = secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    base = listed(F.filter("spans", lambda s: s["kind"] != "format"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = with_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet")).drop("url")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages that stand earlier, and a digest of the others."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere too, in strings of 200 bytes, and a digest of the rest."""
    found = without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return ranked(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs of every document, the most repetitive one, and digests of all runs and of the kept words.

    ``found`` comes from ``periodic_runs``. A run is more repetitive if it has more periods,
    compared exactly; of equal ones the first counts, then the one with the smaller period.
    """
    def better(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("best", F.aggregate("runs", none, better)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
