"""Web archives: converts legacy ARC files to WARC, and reads WARC files.

An ARC file starts with a record that names its version, and the version fixes the fields
of every header line. Each record then declares its length. Identifiers, timestamps, types
and digests that WARC wants are made from those fields. A payload that an earlier capture
already holds becomes a revisit of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.session import ship_package

#: Header fields of an ARC record by format version.
FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "code", "checksum", "location", "offset", "file", "length"),
}
#: Smaller payloads are stored again instead of referred to.
REVISIT_BYTES = 100
RECORDS_PER_FILE = 4000
BATCH_RECORDS = 500


def unzipped(data: bytes) -> bytes:
    """The content of a gzip file of one or more members; other files as they are."""
    if data[:2] != b"\x1f\x8b":
        return data
    out = []
    while data:
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out)


def arc_records(data: bytes) -> Iterator[tuple[dict[str, bytes], bytes]]:
    """Header fields and content of each record of an ARC file, gzipped or not, without the one that describes the file."""
    data = unzipped(data)
    at, names = 0, None
    while at < len(data):
        end = data.index(b"\n", at)
        line = data[at:end]
        if not line.strip():
            at = end + 1
            continue
        # URLs of old crawls may hold spaces; the other fields never do.
        parts = line.rsplit(b" ", (len(names) if names else 5) - 1)
        length = int(parts[-1])
        body = data[end + 1 : end + 1 + length]
        if len(body) < length:
            raise ValueError("an ARC record ends before its declared length")
        if line.startswith(b"filedesc:"):
            names = FIELDS[body.split(b" ", 1)[0]]
        else:
            yield dict(zip(names or FIELDS[b"1"], parts)), body
        at = end + 1 + length


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"]:
            rows = []
            for fields, body in arc_records(data.as_py()):
                head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                rows.append({name: fields[name].decode("utf-8", "replace") for name in ("url", "ip", "date", "type")}
                            | {"head": (head + gap).decode("utf-8", "replace"), "payload": payload})
                if len(rows) == BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, CAPTURE)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, CAPTURE)


CAPTURE = pa.schema([(name, pa.string()) for name in ("url", "ip", "date", "type", "head")] + [("payload", pa.binary())])


def read_arc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """Captures of all ARC files under ``path``; ``key`` is the whole number in the HTTP header ``key_header``, or null.

    A capture of an unknown address (``unknown:``) has a null url.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(_captures, "url string, ip string, date string, type string, head string, payload binary")
    key = F.regexp_extract("head", rf"(?im)^{key_header}:\s*(-?\d+)\s*$", 1)
    digest = F.sha2("payload", 256)
    name = F.md5(F.concat_ws("\n", "url", "date", "head", digest))
    found = found.withColumn("url", F.when(F.col("url") != "unknown:", F.col("url")))
    return found.select(
        "*", F.when(key != "", key.cast("bigint")).alias("key"),
        F.octet_length("payload").cast("long").alias("bytes"), digest.alias("digest"),
        F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>").alias("record_id"))


def convert(captures: DataFrame, path: str) -> None:
    """Write captures as gzipped WARC files under ``path``.

    Of captures with one payload of REVISIT_BYTES or more, that with the least key is the
    response (one without a key comes last), and the others are revisits that hold its
    headers only. Exact repeats of a capture share a record id, and so a type.
    """
    first = captures.where(F.col("bytes") >= REVISIT_BYTES).groupBy(F.col("digest").alias("same")).agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull().alias("none"), "key", "record_id", "url", "date")).alias("first")).where("n > 1")
    joined = captures.join(first, (F.col("digest") == F.col("same")) & (F.col("bytes") >= REVISIT_BYTES), "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    when = lambda date: F.regexp_replace(F.rpad(date, 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    block = F.octet_length("head") + F.when(revisit, 0).otherwise(F.col("bytes"))
    http = F.col("head") != ""
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).when(http, F.lit("response")).otherwise(F.lit("resource"))),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"), F.concat(F.lit("WARC-Date: "), when(F.col("date"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.concat(F.lit("WARC-Payload-Bytes: "), "bytes"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), "first.record_id")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), "first.url")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Date: "), when(F.col("first.date")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: "), F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("type"))),
        F.concat(F.lit("Content-Length: "), block),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), "head", F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    joined.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped WARC file."""
    text, at = unzipped(data), 0
    while at < len(text):
        end = text.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in text[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        length = int(fields["content-length"])
        yield fields, text[end + 4 : end + 4 + length]
        at = end + 8 + length


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, payload_digest, payload_bytes, head) of each record under ``path``.

    Digest and length of a stored payload are taken from its bytes, those of a revisit from its header.
    """
    import hashlib

    ship_package(spark)
    names = ("record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "head")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, block in warc_records(data.as_py()):
                    kind = fields["warc-type"]
                    head, gap, payload = block.partition(b"\r\n\r\n") if kind != "resource" else (b"", b"", block)
                    digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), int(fields["warc-payload-bytes"])
                    if kind != "revisit":
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    rows.append((fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), digest, size, head.decode("utf-8", "replace")))
                yield pa.record_batch([pa.array(x, pa.int64() if name == "payload_bytes" else pa.string()) for name, x in zip(names, zip(*rows))] if rows else
                                      [pa.array([], pa.int64() if name == "payload_bytes" else pa.string()) for name in names], names=list(names))

    kinds = ", ".join(f"{name} {'long' if name == 'payload_bytes' else 'string'}" for name in names)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, kinds)
