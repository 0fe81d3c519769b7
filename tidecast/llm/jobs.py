"""Corpus jobs over a folder of raw tables: each reads its whole table and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import archives, byte_pairs, hidden_markov, host_rules, jaccard, main_text, phrases, repeats, secret_scan, token_files, winnowing
from tidecast.session import new_location

#: The id that closes a document in token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition() -> str:
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether its own text and its host pass the quality rules."""
    judged = host_rules.judge(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *[f"rules.{name}" for name in host_rules.METRICS],
                         "rules.base_failed", "rules.kept", "rules.host_rate")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = winnowing.overlaps(docs, table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("overlap.item_ids", lambda x: x.cast("string")))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), "overlap.contaminated")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its least doc_id."""
    return jaccard.link_components(table(spark, folder, "documents").select("doc_id", "text"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read each one's place, length and checksum back from them."""
    path = new_location(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_definition(), END_ID)
    return token_files.read_token_files(spark, path)


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return byte_pairs.digests(table(spark, folder, "documents"), byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the secrets in every document: those of known form, and all."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_scan.FORMS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def archive_records(spark: SparkSession, legacy: str, key_header: str) -> DataFrame:
    """Convert the ARC files under ``legacy`` to WARC files, and list the records read back from those.

    ``key_header`` names the HTTP header with a page's id.
    """
    path = new_location(spark, "warc")
    archives.convert(archives.read_arc(spark, legacy, key_header), path)
    page = F.regexp_extract("head", rf"(?im)^{key_header}:\s*(-?\d+)\s*$", 1)
    records = archives.read_warc(spark, path).withColumn("page_id", F.when(page != "", page.cast("bigint")))
    first = records.where("record_type != 'revisit'").groupBy("record_id").agg(F.min("page_id").alias("first_id"))
    return records.alias("r").join(first.alias("f"), F.col("r.refers_to") == F.col("f.record_id"), "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("first_id").alias("refers_to"), "url")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model trained on six of seven documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = hidden_markov.score(table(spark, folder, "documents").select("doc_id", "text"), F.coalesce(~held_out, F.lit(True)))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document before and after the removal of passages that an earlier one has."""
    found = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def phrase_list(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most, compared with chance."""
    return phrases.collocations(table(spark, folder, "documents").select("doc_id", "lang", "text"))
