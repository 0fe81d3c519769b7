"""Removes long passages that an earlier document already has.

Every ``window`` consecutive words are an edge of a de Bruijn graph, and neighbouring
edges share all words but one. The graph is never written edge by edge:

1. Edges that follow each other and have the same least short gram form a path. A path is
   one row: the gram, a hash of all its words and its place. Equal passages are cut into
   paths at the same words, but for their first and last path, which also depend on what
   stands around them.
2. Equal paths are joined into one, which knows the least document that holds it, its
   source. A path whose gram no other row has repeats nothing and is dropped. So the work
   that is left grows with the repeats, and a passage in a third of all documents
   is a few rows.
3. Paths of one gram that differ are branches: they may still share edges. The words of
   their sources tell which, so only there do single edges meet.
4. A document loses a path that an earlier source has. Before it does, its words are
   compared with those at the source's coordinates by a digest, so that no collision of
   hashes removes text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.session import new_location, ship_package

WINDOW = 50
#: Words of the short grams that name paths.
GRAM = 10
#: Tasks that share the work on one common edge.
SALTS = 8


def _least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values, from the least of spans that double in length."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == n else np.minimum(values[: len(values) - n + size], values[n - size :])


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, spans.Prefixes]]:
    """For each block of texts: its first text, the text of every word, and the hashes of their runs."""
    for block in spans.blocks(texts):
        starts, ends = block.runs(spans.SPACED[block.data])
        yield block.first, block.owner(starts), spans.Prefixes(block.hashes(starts, ends, spans.BYTE_CODES))


def paths(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Text, least gram, hash of all words, first word and number of edges of every path."""
    found = [[np.empty(0, dtype=np.int64)] * 5]
    gram = min(GRAM, window)
    for first_text, owner, runs in _hashed(texts):
        if len(owner) < window:
            continue
        places = np.arange(len(owner) - gram + 1)
        least = _least_of_next(runs.hashes(places, places + gram), window - gram + 1)
        edges = np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])
        new = np.ones(len(edges), dtype=bool)
        new[1:] = (np.diff(edges) != 1) | (least[edges[1:]] != least[edges[:-1]])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(edges)))
        at = edges[first]
        found.append([first_text + owner[at], least[at].view(np.int64), runs.hashes(at, at + count + window - 1).view(np.int64),
                      at - np.searchsorted(owner, owner[at]), count])
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(text: str | None) -> list[bytes]:
    # bytes.split() parts at ASCII white space, as the paths do.
    return (text or "").encode().split()


def _digest(words: list[bytes]) -> bytes:
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


PROOF = pa.schema([("source", pa.int64()), ("gram", pa.int64()), ("path", pa.int64()), ("digest", pa.binary()), ("edges", pa.list_(pa.int64()))])


def _prove(window: int):
    """Digest of each source's words, and the edges of those that branch."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, asked, sources = batch["text"], batch["sources"].to_pylist(), batch["doc_id"].to_pylist()
            for first_text, owner, runs in _hashed(texts):
                rows = []
                for i in range(int(owner[-1]) + 1 if len(owner) else 0):
                    words, before = _words(texts[first_text + i].as_py()), int(np.searchsorted(owner, i))
                    kept = [x for x in asked[first_text + i] if x["start"] + x["n"] + window - 1 <= len(words)]
                    starts = before + np.array([x["start"] for x in kept], dtype=np.int64)
                    ends = starts + np.array([x["n"] for x in kept], dtype=np.int64) + window - 1
                    for x, start, end, path in zip(kept, starts.tolist(), ends.tolist(), runs.hashes(starts, ends).view(np.int64).tolist()):
                        if path == x["path"]:  # else another text under the same doc_id
                            at = np.arange(start, end - window + 1) if x["branches"] else np.empty(0, dtype=np.int64)
                            rows.append({"source": sources[first_text + i], "gram": x["gram"], "path": path, "digest": _digest(words[start - before : end - before]),
                                         "edges": runs.hashes(at, at + window).view(np.int64)})
                yield pa.RecordBatch.from_pylist(rows, PROOF)
    return prove


RESULT = "doc_id long, n_words long, n_removed long, removed array<array<long>>, kept string"


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, lost, removed, kept = [], [], [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist()):
                words = _words(text)
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for x in repeats or ():
                    part = words[x["start"] : x["start"] + x["n"] + window - 1]
                    if _digest(part) == x["digest"]:
                        if x["shared"] is None:
                            gone[x["start"]] += 1
                            gone[x["start"] + len(part)] -= 1
                        else:
                            for edge in x["shared"]:
                                gone[x["start"] + edge] += 1
                                gone[x["start"] + edge + window] -= 1
                hit = np.cumsum(gone[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                counts.append(len(words))
                lost.append(int(hit.sum()))
                removed.append(edge.reshape(-1, 2).tolist())
                kept.append(b" ".join(words if not hit.any() else [word for word, out in zip(words, hit.tolist()) if not out]).decode())
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(lost, pa.int64()),
                                   pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "n_removed", "removed", "kept"])
    return remove


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, removed, kept) for every row of ``docs`` (doc_id, text).

    A word goes if it lies in ``window`` consecutive words that also stand in a document
    with a smaller doc_id. ``removed`` lists the [first, end) words of each removed
    passage, ``kept`` is the rest, joined by single spaces. All is judged on the
    texts as given. A row without a doc_id keeps all its words and takes none from others,
    and rows that share a doc_id take none from each other. A null or empty text has no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, gram, path, start, n = paths(batch["text"], window)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(text)), "gram": gram, "path": path,
                                   "start": start.astype(np.int32), "n": n.astype(np.int32)})

    stored = new_location(spark, "repeat-paths")
    texts.where("doc_id is not null").mapInArrow(cut, "doc_id long, gram long, path long, start int, n int").write.parquet(stored)
    found = spark.read.parquet(stored)
    joined = found.groupBy("gram", "path").agg(
        F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.count("*").alias("rows"))
    grams = joined.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("rows").alias("total")).where("total > 1")
    repeated = joined.join(grams, "gram").select("gram", "path", "doc_id", "start", "n", (F.col("kinds") > 1).alias("branches"))
    asked = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "path", "start", "n", "branches")).alias("sources"))
    proofs = new_location(spark, "repeat-sources")
    texts.join(asked, "doc_id").select("doc_id", "text", "sources").mapInArrow(
        _prove(window), "source long, gram long, path long, digest binary, edges array<long>").distinct().write.parquet(proofs)
    sources = spark.read.parquet(proofs)

    # An edge of a common passage is part of many paths, so its rows are dealt among several tasks.
    edges = sources.select("gram", "path", "source", F.posexplode("edges").alias("at", "edge")).withColumn("salt", F.pmod("path", F.lit(SALTS)))
    least = edges.groupBy("edge").agg(F.min("source").alias("least"), F.max("source").alias("last")).where("least < last").withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    shared = edges.join(least, ["edge", "salt"]).where("least < source").groupBy("gram", "path").agg(F.collect_list("at").alias("shared"))
    known = sources.drop("edges").join(shared, ["gram", "path"], "left")
    later = F.col("doc_id") > F.col("source")
    repeats = found.join(known, ["gram", "path"]).where(later | F.col("shared").isNotNull()).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "n", "digest", F.when(~later, F.col("shared")).alias("shared"))).alias("repeats"))
    return texts.join(repeats, "doc_id", "left").mapInArrow(_remove(window), RESULT)
