"""Cleans a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder of the raw tables) and returns a DataFrame. It is
written as Parquet and read again for the next stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import byte_pairs, host_rules, jaccard, jobs, secret_scan, winnowing
from tidecast.session import new_location


#: Rows that travel to Python together: whole texts are long, so a batch is smaller than Spark's default.
BATCH_ROWS = "2000"


def in_small_batches(docs: DataFrame) -> DataFrame:
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, by their own text or their host's."""
    return host_rules.keep_good(in_small_batches(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose word shingles link at a Jaccard similarity of 0.8.

    Shingles are of five words, so that common phrases alone link nothing.
    """
    return jaccard.keep_one_of_each(in_small_batches(docs), size=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return winnowing.drop_contaminated(in_small_batches(docs), jobs.table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    return byte_pairs.with_ids(in_small_batches(docs), byte_pairs.read_ranks(jobs.tokenizer_file("byte_bpe_50k.tiktoken"))).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact_secrets),
    ("byte-level encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
