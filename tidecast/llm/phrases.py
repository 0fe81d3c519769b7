"""Finds phrases whose words stand together far more often than chance.

Rabin-Karp fingerprints of all n-grams come from one prefix polynomial over a batch of
texts. A shuffle adds up their counts and keeps the place of one occurrence. An n-gram can
only be frequent if those within it are, so shorter ones are counted first; what is
frequent then goes to all tasks as a bit filter. Its size is fixed: a fuller filter lets more
n-grams through to the shuffle and never holds back a frequent one. Only frequent
phrases become text, from the places kept, where their fingerprints are checked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.llm.pieces import slices
from tidecast.session import new_location, release_shuffles, ship_package

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Sizes that are counted together, each after the sizes before it have become a filter, and in how many
#: slices: pairs are by far the most, so only half of their fingerprints are on disk at a time.
ROUNDS = (((1,), 1), ((2,), 2), ((3,), 1), ((4, 5), 1))
#: The filter has 2**FILTER_BITS bits (16 MB) and is made of this many parts.
FILTER_BITS = 27
FILTER_PARTS = 512

BREAKS = spans.byte_class(".,;:!?\n\x0b\x0c\r")
INSIDE = BREAKS & spans.byte_class(" \t")
COUNTED = "print long, proof int, size int, n int, doc_id long, at int"


class Grams:
    """The n-grams of a block of texts that lie within one piece."""

    def __init__(self, block: spans.Block, langs: np.ndarray):
        self.starts, self.ends = block.runs(INSIDE[block.data])
        self.owner = block.owner(self.starts)
        breaks = np.cumsum(~BREAKS[block.data])
        # Grows from one piece to the next, and from one text to the next.
        self.piece = breaks[self.starts] + self.owner if len(self.starts) else self.owner
        words = block.hashes(self.starts, self.ends, spans.LOWER_CODES)
        # Counts are kept by language, so equal words of two languages differ.
        self.words = spans.mix(words + langs[block.first + self.owner])
        self.runs = spans.Prefixes(self.words)

    def whole(self, size: int) -> np.ndarray:
        """First words of all n-grams."""
        return np.flatnonzero(self.piece[: max(len(self.piece) - size + 1, 0)] == self.piece[size - 1 :])

    def prints(self, at: np.ndarray, size: int) -> np.ndarray:
        return self.runs.hashes(at, at + size)

    def proofs(self, at: np.ndarray, size: int) -> np.ndarray:
        """A second hash, since fingerprints alone could meet."""
        total = sum((self.words[at + i] * spans.GRAM_CODES[i] for i in range(size)), np.zeros(len(at), dtype=np.uint64))
        return (total >> np.uint64(32)).astype(np.uint32).view(np.int32)


def lang_codes(langs: pa.Array) -> np.ndarray:
    """A hash of each text's language, unlike that of an equal word: ``en`` in German texts is not ``de`` in English ones."""
    codes = np.zeros(len(langs), dtype=np.uint64)
    for block in spans.blocks(langs):
        codes[block.first : block.first + len(block)] = spans.mix(block.hashes(block.bounds[:-1], block.bounds[1:], spans.BYTE_CODES))
    return codes


def _bits(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _passes(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = _bits(prints)
    return (known[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of a few megabytes of text, since the n-grams of a part take many times its size."""
    for batch in batches:
        first = 0
        for texts in slices(batch["text"]):
            yield batch.slice(first, len(texts))
            first += len(texts)


def _count(sizes: tuple[int, ...], known, slices: int, part: int):
    """(fingerprint, count, one place) of the distinct n-grams of each part of a batch whose shorter ones pass the filter ``known``.

    ``part`` is the slice of all fingerprints to count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = sizes[0] - 1
        for batch in parts_of(batches):
            langs, found = lang_codes(batch["lang"]), []
            for block in spans.blocks(batch["text"]):
                grams = Grams(block, langs)
                if shorter:
                    frequent = np.zeros(len(grams.words) + 1, dtype=bool)
                    at = grams.whole(shorter)
                    frequent[at[_passes(known.value, grams.prints(at, shorter))]] = True
                first = np.searchsorted(grams.owner, np.arange(len(block)))
                for size in sizes:
                    at = grams.whole(size)
                    for i in range(size - shorter + 1 if shorter else 0):
                        at = at[frequent[at + i]]
                    prints = grams.prints(at, size)
                    if slices > 1:
                        mine = prints % np.uint64(slices) == part
                        at, prints = at[mine], prints[mine]
                    owner = grams.owner[at]
                    found.append((prints, grams.proofs(at, size), np.full(len(at), size, dtype=np.int32),
                                  block.first + owner, (at - first[owner]).astype(np.int32)))
            if not found:
                continue
            prints, proofs, lengths, texts, at = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((proofs, prints))
            prints, proofs = prints[order], proofs[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (prints[1:] != prints[:-1]) | (proofs[1:] != proofs[:-1])
            new = np.flatnonzero(new)
            one = order[new]
            yield pa.record_batch({
                "print": prints[new].view(np.int64), "proof": proofs[new], "size": lengths[one],
                "n": np.diff(np.append(new, len(order))).astype(np.int32), "doc_id": batch["doc_id"].take(pa.array(texts[one])), "at": at[one]})
    return count


def _filter(frequent: DataFrame) -> np.ndarray:
    """The bits of all fingerprints, made in parts on the executors. Its size does not depend on the data."""
    part_bits = (1 << FILTER_BITS) // FILTER_PARTS

    def fill(rows: pa.Table) -> pa.Table:
        bits = np.zeros(part_bits, dtype=bool)
        bits[rows["bit"].to_numpy() % part_bits] = True
        return pa.table({"part": rows["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bit = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    parts = frequent.select(bit.alias("bit")).distinct().withColumn("part", F.floor(F.col("bit") / part_bits).cast("int"))
    known = np.zeros((FILTER_PARTS, part_bits // 8), dtype=np.uint8)
    for part, bits in parts.groupBy("part").applyInArrow(fill, "part int, bits binary").collect():
        known[part] = np.frombuffer(bits, dtype=np.uint8)
    return known.ravel()


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases at the places asked for, where their fingerprints fit."""
    for batch in batches:
        langs, asked = lang_codes(batch["lang"]), batch["asked"].to_pylist()
        for block in spans.blocks(batch["text"]):
            grams, rows = Grams(block, langs), []
            counts = spans.per_text(grams.owner, len(block))
            places = [(i, x) for i in range(len(block)) for x in asked[block.first + i] if x["at"] + x["size"] <= counts[i]]
            at = np.array([x["at"] for _, x in places], dtype=np.int64) + np.searchsorted(grams.owner, [i for i, _ in places])
            for size in range(1, LONGEST + 1):
                some = np.flatnonzero([x["size"] == size for _, x in places])
                for k, found, proof in zip(some.tolist(), grams.prints(at[some], size).view(np.int64).tolist(), grams.proofs(at[some], size).tolist()):
                    i, x = places[k]
                    if (found, proof) == (x["print"], x["proof"]):
                        words = zip(grams.starts[at[k] : at[k] + size].tolist(), grams.ends[at[k] : at[k] + size].tolist())
                        phrase = b" ".join(block.data[a:b].tobytes() for a, b in words).lower()
                        rows.append((batch["lang"][block.first + i].as_py(), phrase.decode(), size, x["n"]))
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                  ["lang", "phrase", "size", "a"])


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a): all phrases of 1 to 5 words with ``a`` >= ``least`` occurrences; and (lang, n), the words of each language.

    ``docs`` has doc_id, lang and text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    path, known = new_location(spark, "phrase-counts"), None
    for sizes, slices in ROUNDS:
        for part in range(slices):
            counted = texts.mapInArrow(_count(sizes, known, slices, part), COUNTED)
            # Any occurrence will do. All columns of a fixed width keep this a hash aggregate.
            frequent = counted.groupBy("print", "proof").agg(F.sum("n").alias("n"), *[F.first(x).alias(x) for x in ("size", "doc_id", "at")])
            frequent.where(F.col("n") >= least).write.parquet(f"{path}/from={sizes[0]}/part={part}")
            del counted, frequent
            release_shuffles(spark)
        if known is not None:
            known.destroy()
        if sizes != ROUNDS[-1][0]:
            known = spark.sparkContext.broadcast(_filter(spark.read.parquet(f"{path}/from={sizes[0]}")))
    asked = spark.read.parquet(path).groupBy("doc_id").agg(F.collect_list(F.struct("print", "proof", "size", "n", "at")).alias("asked"))
    written = texts.join(asked, texts["doc_id"].eqNullSafe(asked["doc_id"])).select("lang", "text", "asked").mapInArrow(
        _write_out, "lang string, phrase string, size int, a long").distinct()
    split = F.split("text", "[ \t.,;:!?\n\x0b\x0c\r]+")
    words = texts.select("lang", F.size(F.array_remove(split, "")).cast("long").alias("n"))
    return written, words.where("text is not null").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase of 2 to 5 words with ``a`` >= ``least`` occurrences scores floor(1000 a n / (l r)), where
    l and r count the two parts of its lowest-scoring cut (the earliest of equal ones) and n all words. A
    phrase that only occurs within a longer one is left out. Words are
    lower-cased (A-Z) and never reach across punctuation or line ends. Ties go to
    the larger count, then to the phrase first in byte order. Null languages are ``und``; null
    and empty texts have no words.
    """
    path = new_location(docs.sparkSession, "phrases")
    phrases, totals = frequent_phrases(docs, least)
    phrases.write.parquet(path)
    phrases = docs.sparkSession.read.parquet(path)
    words = F.split("phrase", " ")
    part = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    long = phrases.where("size > 1").withColumn("words", words)
    # A longer phrase as frequent as this one passes that on through every size between.
    within = long.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "a")
    covered = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = long.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    count = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    counted = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = {name: F.col(name).cast("decimal(18,0)") for name in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["n"], wide["l"] * wide["r"])
    lowest = counted.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
