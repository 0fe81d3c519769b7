"""Quality rules for documents, and for the hosts that publish them.

A document fails by its own text when it has under ten words or when repeated
five-word windows cover over a fifth of it. A host whose documents mostly fail is
then rejected as a whole. Small hosts say little about themselves, so each host's
failure rate is shrunk towards the rates of all hosts by a beta prior fitted to
them, and the shrunk rate decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.session import ship_package

MIN_WORDS = 10
WINDOW = 5
#: A text fails when more than this share (in percent) of its words lies in repeated windows.
MAX_REPEATED_PERCENT = 20
#: A host is rejected when its shrunk failure rate exceeds this.
MAX_HOST_RATE = 0.6

SYMBOLS = ~spans.byte_class("#*$%&|<>")
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_metrics(texts: pa.Array) -> pa.Array:
    """Struct of METRICS for each text; a null or empty text has zeros."""
    found = {name: [] for name in METRICS}
    for block in spans.blocks(texts):
        n, data = len(block), block.data
        inside = spans.SPACED[data]
        starts, ends = block.runs(inside)
        owner = block.owner(starts)
        # A code point has exactly one byte that is no continuation byte.
        characters = np.concatenate([[0], np.cumsum(inside & ((data & 0xC0) != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        words = block.hashes(starts, ends, spans.BYTE_CODES)
        grams, at = spans.grams(words, owner, WINDOW)
        again = _repeated(grams, owner[at])
        in_repeat = spans.covered(at[again], WINDOW, len(words))

        line_starts, line_ends = block.runs(data != 10)
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[has_word], line_ends[has_word]
        line_owner = block.owner(line_starts)
        lines = np.stack([line_owner.astype(np.uint64), block.hashes(line_starts, line_ends, spans.BYTE_CODES)], axis=1)
        distinct = np.unique(lines, axis=0)[:, 0].astype(np.int64)

        found["n_words"].append(spans.per_text(owner, n))
        found["word_chars"].append(np.diff(characters[block.bounds]))
        found["n_symbols"].append(np.diff(symbols[block.bounds]))
        found["n_dup_lines"].append(spans.per_text(line_owner, n) - spans.per_text(distinct, n))
        found["n_repeat_words"].append(spans.per_text(owner[in_repeat], n))
    columns = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in found.values()]
    return pa.StructArray.from_arrays(columns, names=list(METRICS))


def _repeated(grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each n-gram occurs twice or more in its text."""
    keys = spans.mix(grams + owner.astype(np.uint64) * spans.GRAM_CODES[-1])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def with_metrics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``rules``: METRICS and ``base_failed`` of the whole text."""
    ship_package(docs.sparkSession)
    kind = "struct<" + ",".join(f"{name}:bigint" for name in METRICS) + ">"
    measured = docs.withColumn("rules", F.arrow_udf(text_metrics, kind)("text"))
    words = F.col("rules.n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("rules.n_repeat_words") > MAX_REPEATED_PERCENT * words)
    return measured.withColumn("rules", F.col("rules").withField("base_failed", failed))


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether the host is rejected.

    The beta prior has the mean and variance of the hosts' own rates (method of
    moments, hosts weighted alike). Where the rates do not vary, or vary more than
    any beta distribution can, the prior counts as one document at the mean rate.
    A null host is a host of its own.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("rules.base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(F.struct(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var")).alias("prior")).scalar()
    mean, var = F.col("prior.mean"), F.col("prior.var")
    size = F.when(var > 0, mean * (1 - mean) / F.nullif(var, F.lit(0.0)) - 1)
    return (hosts.withColumn("prior", spread)
            .withColumn("weight", F.greatest(F.coalesce(size, F.lit(1.0)), F.lit(1.0)))
            .withColumn("rate", (F.col("n_failed") + mean * F.col("weight")) / (F.col("n_docs") + F.col("weight")))
            .select("host", "n_docs", "n_failed", "rate", (F.col("rate") > max_rate).alias("rejected")))


def judge(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with ``rules`` (metrics, ``base_failed``, ``host_rate``, ``kept``) for every row.

    Repeated rows are judged alike. An input column named ``rules`` is replaced.
    The texts are measured twice, once for the hosts and once for the rows: that
    costs less than storing the corpus between the two.
    """
    measured = with_metrics(docs)
    hosts = host_verdicts(with_metrics(docs.select(host, "text")), host, max_rate)
    verdict = hosts.select(F.struct("host", "rate", "rejected").alias("verdict"))
    joined = measured.join(verdict, measured[host].eqNullSafe(F.col("verdict.host")), "left")
    kept = ~F.col("rules.base_failed") & ~F.col("verdict.rejected")
    rules = F.col("rules").withField("host_rate", F.col("verdict.rate")).withField("kept", kept)
    return joined.withColumn("rules", rules).drop("verdict")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    return judge(docs).where("rules.kept").select(*[F.col(f"`{name}`") for name in docs.columns if name != "rules"])
