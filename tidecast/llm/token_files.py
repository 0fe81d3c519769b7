"""Token-id files with compact document boundaries.

A file is a series of shards. A shard holds the ids of consecutive documents in one
flat array, after two Elias-Fano lists: the documents' ends in that array, and their
doc_ids. Such a list of n ascending numbers below u takes about 2 + log2(u / n) bits a
number and still finds any of them directly.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.pieces import Pieces, slices
from tidecast.session import Steps, ship_package

MAGIC = b"TCTOKENS"
HEADER = struct.Struct("<8sqqqqqq")  # magic, ids, bytes an id, documents without doc_id, least doc_id, bytes of both lists
LIST_HEADER = struct.Struct("<qqq")  # numbers, low bits, bytes of the low part
#: A shard closes at about this many bytes of ids; a file holds few shards, so that one fits a task.
SHARD_BYTES = 4 << 20
SHARDS_PER_FILE = 2
#: One remembered place in the high part for so many numbers.
SELECT_STEP = 64
#: Encoded pieces a worker keeps between batches, and the longest of them.
KEPT_PIECES = 500_000
KEPT_LENGTH = 40
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 8 << 20


class EliasFano:
    """Ascending whole numbers from 0 on: low bits packed, high bits as gaps in unary."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, low_bytes = LIST_HEADER.unpack_from(data)
        body = np.frombuffer(data, dtype=np.uint8, offset=LIST_HEADER.size)
        self.low, self.high = body[:low_bytes], body[low_bytes:]
        ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
        #: The byte of the high part in which each SELECT_STEP-th number lies, and the ones before it.
        self.steps = np.searchsorted(ones, np.arange(0, self.n, SELECT_STEP), side="right")
        self.before = np.where(self.steps > 0, ones[self.steps - 1], 0) if self.n else self.steps

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.int64)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        low = np.packbits(low.astype(np.uint8), bitorder="little").tobytes()
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, dtype=np.uint8)
        high[places] = 1
        return LIST_HEADER.pack(n, low_bits, len(low)) + low + np.packbits(high, bitorder="little").tobytes()

    def _low(self, i: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        return (((self.low[bits >> 3] >> (bits & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        i = np.arange(self.n)
        return ((places - i) << self.low_bits) | self._low(i)

    def __getitem__(self, i: int) -> int:
        """The i-th number, from its nearest remembered place on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte, seen = int(self.steps[i // SELECT_STEP]), int(self.before[i // SELECT_STEP])
        while seen + (ones := int(self.high[byte]).bit_count()) <= i:
            byte, seen = byte + 1, seen + ones
        ones = int(self.high[byte])
        for _ in range(i - seen):
            ones &= ones - 1  # drops the lowest one
        place = 8 * byte + (ones & -ones).bit_length() - 1
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        low = int.from_bytes(self.low[first >> 3 : (last + 7) >> 3].tobytes(), "little") >> (first & 7)
        return ((place - i) << self.low_bits) | (low & ((1 << self.low_bits) - 1))


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


#: Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes, in order, as U+0100 and on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {byte: byte if byte in _VISIBLE else 256 + sum(x not in _VISIBLE for x in range(byte)) for byte in range(256)}
#: Signs that often follow a word; a run of them is a word of its own.
SIGNS = ".,;:!?"


def encode(texts: pa.Array, definition: str, width: int) -> list[bytes]:
    """Ids of each text under a byte-level tokenizer, ``width`` bytes each; a null text has none."""
    tokenizer, kept = _tokenizer(definition)
    as_bytes, out = _id_bytes(definition, width), []

    def word(text: str) -> bytes:
        """A whole word needs the merges alone."""
        found = kept.get(text)
        if found is None:
            letters = text.encode().decode("latin-1").translate(_ALPHABET)
            found = kept[text] = b"".join([as_bytes[x.id] for x in tokenizer.model.tokenize(letters)])
        return found

    for part in slices(texts, SLICE_BYTES):
        pieces = Pieces(part)
        found, other = [kept.get(x) for x in pieces.strings], []
        for i in [i for i, x in enumerate(found) if x is None]:
            piece = pieces.strings[i]
            stem = piece.rstrip(SIGNS)
            if stem[stem[:1] == " " :].isalpha():
                found[i] = word(stem) if stem == piece else word(stem) + word(piece[len(stem) :])
            else:
                other.append(i)
        for first in range(0, len(other), 10_000):
            some = other[first : first + 10_000]
            for i, x in zip(some, tokenizer.encode_batch_fast([pieces.strings[i] for i in some], add_special_tokens=False)):
                found[i] = b"".join([as_bytes[x] for x in x.ids])
                if len(pieces.strings[i]) <= KEPT_LENGTH:
                    kept[pieces.strings[i]] = found[i]
        if len(kept) > KEPT_PIECES:
            # What these texts use is what the next ones need most.
            used = {x: kept[x] for x in pieces.strings if x in kept}
            kept.clear()
            kept.update(used)
        out += pieces.join(found)
    return out


@lru_cache(maxsize=2)
def _id_bytes(definition: str, width: int) -> list[bytes]:
    return [i.to_bytes(width, "little") for i in range(_tokenizer(definition)[0].get_vocab_size())]


def id_width(definition: str) -> int:
    """Bytes that hold every id of a tokenizer."""
    return 2 if _tokenizer(definition)[0].get_vocab_size() <= 1 << 16 else 4


def pack(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """A shard of documents in ascending doc_id order, those without one first."""
    missing = sum(x is None for x in doc_ids)
    known = np.array(doc_ids[missing:], dtype=np.int64)
    least = int(known[0]) if len(known) else 0
    ends = EliasFano.encode(np.cumsum([len(x) // width for x in ids]))
    names = EliasFano.encode(known - least)
    data = b"".join(ids)
    return HEADER.pack(MAGIC, len(data) // width, width, missing, least, len(ends), len(names)) + ends + names + data


class Shard:
    """A shard of a token file, of which any document is found directly."""

    def __init__(self, data: bytes, at: int = 0):
        magic, n, width, self.missing, self.least, ends, names = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at += HEADER.size
        self.ends = EliasFano(data[at : at + ends])
        self.names = EliasFano(data[at + ends : at + ends + names])
        at += ends + names
        self.ids = np.frombuffer(data, f"<u{width}", n, at)
        self.next = at + n * width + 1  # shards are written as lines

    def __len__(self) -> int:
        return self.ends.n

    def __getitem__(self, i: int) -> tuple[int | None, int, np.ndarray]:
        """doc_id, start and ids of the i-th document."""
        end = self.ends[i]
        start = self.ends[i - 1] if i else 0
        return None if i < self.missing else self.names[i - self.missing] + self.least, start, self.ids[start:end]


def unpack(data: bytes) -> Iterator[Shard]:
    """The shards of a file."""
    at = 0
    while at < len(data):
        shard = Shard(data, at)
        yield shard
        at = shard.next


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids, each document's followed by ``end_id``, by ascending doc_id."""
    ship_package(docs.sparkSession)
    width = id_width(definition)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, size = [], [], 0
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            for name, found in zip(batch["doc_id"].to_pylist(), encode(batch["text"], definition, width)):
                names.append(name)
                ids.append(found + end)
                size += len(ids[-1])
                if size >= SHARD_BYTES:
                    yield pa.record_batch({"shard": [pack(names, ids, width)]})
                    names, ids, size = [], [], 0
        if names:
            yield pa.record_batch({"shard": [pack(names, ids, width)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The text writer puts out bytes as they are.
    ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", SHARDS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document; start counts the ids of all documents before it."""
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"].to_pylist(), batch["content"]):
                before = 0
                for shard in unpack(data.as_py()):
                    found = [(name, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for name, start, ids in shard]
                    yield pa.record_batch([pa.array([file] * len(found)), *[pa.array(x, pa.int64()) for x in zip(*found)]],
                                          ["file", "doc_id", "start", "n_tokens", "ids_crc32"])
                    before += len(shard.ids)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = Steps(spark, "token-index").keep(files.mapInArrow(documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long"))
    # One row per file, in the order of the documents; names tell files apart that hold one doc_id only.
    earlier = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(totals, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
