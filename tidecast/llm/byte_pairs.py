"""Byte-level BPE from a file of ranks, as recursive queries over tables of tokens.

Each task keeps the vocabulary and its merges as tables of an in-process DuckDB. A
recursive query holds one row per unfinished word: it lays the word's tokens out by
position, joins neighbours with the merge table, contracts the leftmost pair of least
rank, and repeats until no word has a pair left. Decoding joins ids with the vocabulary
and strings the bytes together in order. Work is bounded by the distinct words of a
batch; a single word of many thousand bytes takes as many steps as it has merges.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.pieces import Pieces, slices
from tidecast.session import ship_package

#: Words a query takes at once, and words a worker keeps between batches.
QUERY_WORDS = 20_000
KEPT_WORDS = 500_000

MERGE = """
WITH RECURSIVE state(word, tokens, done) AS (
  SELECT word, CASE WHEN v.id IS NULL THEN tokens ELSE [v.id] END, v.id IS NOT NULL FROM words LEFT JOIN vocabulary v USING (bytes)
  UNION ALL
  SELECT s.word,
         CASE WHEN best IS NULL THEN tokens
              ELSE tokens[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER] || tokens[(best & 4294967295) + 2:] END,
         best IS NULL
  FROM state s LEFT JOIN (
    SELECT word, min((merged::BIGINT << 32) | position) AS best
    FROM (SELECT word, unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second, unnest(range(1, len(tokens))) AS position
          FROM state WHERE NOT done)
    JOIN merges USING (first, second) GROUP BY word) USING (word)
  WHERE NOT done)
SELECT word, tokens FROM state WHERE done ORDER BY word
"""

DECODE = """
SELECT item, string_agg(hex(bytes), '' ORDER BY position) AS text
FROM (SELECT item, unnest(tokens) AS id, unnest(range(len(tokens))) AS position FROM items) JOIN vocabulary USING (id)
GROUP BY item
"""


def read_ranks(path: str) -> str:
    """Content of a rank file: a token in base64 and its rank on each line."""
    with open(path, encoding="ascii") as file:
        return file.read()


class Codec:
    """The tables of one vocabulary."""

    def __init__(self, ranks: str):
        import duckdb

        pairs = [line.split() for line in ranks.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        merges = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._table("merges", {k: pa.array(v, pa.int32()) for k, v in zip(("first", "second", "merged"), zip(*merges))})
        self._table("vocabulary", {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": pa.array(self.ranks, pa.binary())})
        self.kept: dict[str, tuple[bytes, bytes]] = {}

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, words being cut as Pieces.words does."""
        out = []
        for i in range(0, len(words), QUERY_WORDS):
            some = [word.encode() for word in words[i : i + QUERY_WORDS]]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in some])])
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self.of_byte[np.frombuffer(b"".join(some), np.uint8)]))
            self.db.register("words", pa.table({"word": np.arange(len(some)), "bytes": pa.array(some, pa.binary()), "tokens": tokens}))
            out += self.db.sql(MERGE).to_arrow_table()["tokens"].to_pylist()
        return out

    def decode(self, items: list[list[int]]) -> list[bytes]:
        """Bytes of each list of ids."""
        out = [b""] * len(items)
        for i in range(0, len(items), QUERY_WORDS):
            some = items[i : i + QUERY_WORDS]
            self.db.register("items", pa.table({"item": np.arange(i, i + len(some)), "tokens": pa.array(some, pa.list_(pa.int32()))}))
            found = self.db.sql(DECODE).to_arrow_table()
            for item, text in zip(found["item"].to_pylist(), found["text"].to_pylist()):
                out[item] = bytes.fromhex(text)
        return out

    def round_trip(self, texts: pa.Array) -> list[tuple[bytes, bytes]]:
        """For each text its ids as decimals, each after a space, and the bytes decoded from them."""
        out = []
        for part in slices(texts):
            pieces = Pieces(part)
            words = pieces.words()
            if len(self.kept) > KEPT_WORDS:
                self.kept.clear()
            new = list({word: None for found in words for word in found if word not in self.kept})
            ids = self.encode(new)
            for word, found, decoded in zip(new, ids, self.decode(ids)):
                self.kept[word] = "".join(f" {i}" for i in found).encode(), decoded
            coded = pieces.join([b"".join([self.kept[word][0] for word in found]) for found in words])
            decoded = pieces.join([b"".join([self.kept[word][1] for word in found]) for found in words])
            out += zip(coded, decoded)
        return out


@lru_cache(maxsize=2)
def codec(ranks: str) -> Codec:
    return Codec(ranks)


def with_ids(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the column ``ids``, the token ids of ``text``; a null or empty text has none."""
    ship_package(docs.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        found = [np.array(ids.split(), dtype=np.int32) for ids, _ in codec(ranks).round_trip(texts)]
        return pa.array(found, pa.list_(pa.int32()))

    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>")("text"))


def with_text(coded: DataFrame, ranks: str) -> DataFrame:
    """``coded`` with the column ``text`` decoded from ``ids``; null ids give an empty text."""
    ship_package(coded.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([x.decode(errors="replace") for x in codec(ranks).decode([x or [] for x in ids.to_pylist()])], pa.string())

    return coded.withColumn("text", F.arrow_udf(decode, "string")("ids"))


def digests(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every row: digests of the ids and of what they decode to."""
    ship_package(docs.sparkSession)

    def digest(texts: pa.Array) -> pa.Array:
        found = codec(ranks).round_trip(texts)
        return pa.StructArray.from_arrays([
            pa.array([ids.count(b" ") for ids, _ in found], pa.int64()),
            pa.array([hashlib.sha256(ids[1:]).hexdigest() for ids, _ in found], pa.string()),
            pa.array([hashlib.sha256(text).hexdigest() for _, text in found], pa.string()),
        ], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    return docs.select("doc_id", F.arrow_udf(digest, kind)("text").alias("found")).select("doc_id", "found.*")
