"""Benchmark decontamination by winnowed fingerprints.

A document word is hit when it lies in an occurrence of a benchmark window: WINDOW
consecutive words of an item, or all words of a shorter item. Comparing every window
of a corpus would move the corpus, so both sides keep only the least k-gram hash of
each run of consecutive k-grams. Two texts that share a whole window share such a
run, and so its least hash. Documents and items that share a fingerprint are then
compared word by word, and the hits extended to whole windows.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.session import ship_package

WINDOW = 13
GRAM = 5
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: ASCII capitals only, unlike str.lower().
LOWER = {i: i + 32 for i in range(65, 91)}
#: A document is contaminated when one word in this many, or more, is hit.
HIT_SHARE = 20


def split_words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def fingerprints(texts: pa.Array, keep: int, short: tuple[int, ...]) -> pa.Array:
    """Distinct fingerprints of each text.

    They are the least GRAM-word hash in every ``keep`` consecutive ones, and all
    hashes of n words for each n in ``short``.
    """
    owners, prints, first = [], [], 0
    for block in spans.blocks(texts):
        starts, ends = block.runs(spans.ALPHANUMERIC[block.data])
        owner = block.owner(starts)
        words = block.hashes(starts, ends, spans.LOWER_CODES)
        grams, at = spans.grams(words, owner, GRAM)
        if len(grams):
            # A text with fewer grams than a window has keeps its least one over what there is.
            least = _sliding_least(grams, owner[at], keep)
            owners.append(owner[at] + block.first)
            prints.append(least)
        for n in short:
            grams, at = spans.grams(words, owner, n)
            owners.append(owner[at] + block.first)
            prints.append(grams + np.uint64(n))
    if not prints:
        return pa.array([[]] * len(texts), pa.list_(pa.int64()))
    pairs = np.stack([np.concatenate(owners).astype(np.uint64), np.concatenate(prints)], axis=1)
    # Neighbouring windows mostly keep the same hash; exact repeats further apart do no harm.
    fresh = np.ones(len(pairs), dtype=bool)
    fresh[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    pairs = pairs[fresh]
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1, dtype=np.uint64))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs[:, 1].view(np.int64)))


def _sliding_least(values: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values from each place on, as far as they belong to the same text.

    Near the end of a text the run is shorter; that only adds fingerprints.
    """
    least = values.copy()
    for i in range(1, width):
        same = owner[i:] == owner[:-i]
        np.minimum(least[:-i], np.where(same, values[i:], least[:-i]), out=least[:-i])
    return least


@lru_cache(maxsize=4096)
def _windows(text: str) -> tuple[int, frozenset[str]]:
    """Length of an item's windows in words, and the windows."""
    words = split_words(text)
    n = min(WINDOW, len(words))
    return n, frozenset(" ".join(words[i : i + n]) for i in range(len(words) - n + 1)) if n else frozenset()


def extend_hits(texts: pa.Array, candidates: pa.Array) -> pa.Array:
    """Words, hit words and the places (from 0) of the occurring items in ``candidates`` of each text."""
    counts = np.zeros(len(texts), dtype=np.int64)
    for block in spans.blocks(texts):
        starts, _ = block.runs(spans.ALPHANUMERIC[block.data])
        counts[block.first : block.first + len(block)] = spans.per_text(block.owner(starts), len(block))
    hits, found = np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
    for row in np.flatnonzero(candidates.is_valid().to_numpy(zero_copy_only=False)):
        words = split_words(texts[row].as_py())
        hit = np.zeros(len(words), dtype=bool)
        grams: dict[int, dict[str, list[int]]] = {}
        for place, item in enumerate(candidates[row].as_py()):
            n, windows = _windows(item or "")
            if n and n not in grams:
                grams[n] = {}
                for i in range(len(words) - n + 1):
                    grams[n].setdefault(" ".join(words[i : i + n]), []).append(i)
            at = [i for window in windows for i in grams[n].get(window, ())]
            if at:
                hit |= spans.covered(np.array(at), n, len(words))
                found[row].append(place)
        hits[row] = hit.sum()
    return pa.StructArray.from_arrays(
        [pa.array(counts), pa.array(hits), pa.array(found, pa.list_(pa.int32()))], names=["n_words", "n_hit", "places"])


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``overlap``: n_words, n_hit, item_ids and contaminated.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Rows may repeat and
    ids may be null or shared: each row is judged by its own text. A null or empty
    text has no words; an item without words never occurs. An item_id with several
    texts is listed once. An input column named ``overlap`` is replaced.
    """
    ship_package(docs.sparkSession)
    items = items.select("item_id", F.col("text").alias("item")).where("item is not null").distinct()
    count = F.arrow_udf(lambda texts: pa.array([min(len(split_words(x)), WINDOW) for x in texts.to_pylist()], pa.int32()), "int")
    # At most WINDOW distinct lengths reach the Spark driver.
    lengths = sorted(row[0] for row in items.select(count("item")).distinct().collect() if row[0])
    keep = min([n for n in lengths if n >= GRAM], default=WINDOW) - GRAM + 1
    short = tuple(n for n in lengths if n < GRAM)
    prints = F.arrow_udf(lambda texts: fingerprints(texts, keep, short), "array<bigint>")

    of_items = items.select("item_id", "item", F.explode(prints("item")).alias("print")).distinct()
    of_docs = docs.select(F.col("doc_id").alias("id"), F.explode(prints("text")).alias("print"))
    met = of_docs.join(of_items, "print").groupBy("id").agg(F.collect_set(F.struct("item_id", "item")).alias("near"))

    extend = F.arrow_udf(extend_hits, "struct<n_words:bigint,n_hit:bigint,places:array<int>>")
    joined = docs.join(met, docs["doc_id"].eqNullSafe(met["id"]), "left")
    seen = joined.withColumn("overlap", extend("text", F.col("near.item")))
    n_words, n_hit = F.col("overlap.n_words"), F.col("overlap.n_hit")
    ids = F.array_distinct(F.transform("overlap.places", lambda i: F.col("near")[i]["item_id"]))
    return seen.withColumn("overlap", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.coalesce(ids, F.array().cast("array<bigint>")).alias("item_ids"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= n_words)).alias("contaminated"))).drop("id", "near")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    kept = overlaps(docs, items).where("not overlap.contaminated")
    return kept.select(*[F.col(f"`{name}`") for name in docs.columns if name != "overlap"])
