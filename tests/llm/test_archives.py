"""ARC files of both versions, made up for the test, converted to WARC and read back."""

import gzip
import hashlib

import pytest

from tidecast.llm import archives
from tidecast.session import new_location

LONG = b"<p>" + b"x" * 200


def arc(version, records):
    about = b"%d 0 Example\nnames of the fields\n" % version
    data = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    rest = b" " if version == 1 else b" 200 - - 0 a.arc "
    for url, key, payload in records:
        body = b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % key + payload if key is not None else payload
        data += b"%s 192.0.2.1 20010203040506 text/html%s%d\n%s\n" % (url, rest, len(body), body)
    return data


def test_captures_become_responses_and_revisits(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, [(b"http://a.example/b c", 9, LONG), (b"http://b.example/", 4, LONG), (b"http://c.example/", 5, b"short")]))
    (tmp_path / "b.arc").write_bytes(arc(2, [(b"http://d.example/", 6, b"short"), (b"http://e.example/", 12, LONG), (b"dns:e", None, b"\r\n\r\nWARC/1.1\r\n\xff")]))
    path = new_location(spark, "warc")
    archives.convert(archives.read_arc(spark, str(tmp_path), "X-Key"), path)
    rows = archives.read_warc(spark, path).collect()
    by_url = {r.url: r for r in rows}
    assert len(by_url) == len(rows) == 6
    assert {url: r.record_type for url, r in by_url.items()} == {
        "http://a.example/b c": "revisit", "http://b.example/": "response", "http://c.example/": "response",
        "http://d.example/": "response", "http://e.example/": "revisit", "dns:e": "resource"}
    assert {r.refers_to for r in rows} == {None, by_url["http://b.example/"].record_id}
    assert {r.payload_digest for r in rows if r.payload_bytes == len(LONG)} == {hashlib.sha256(LONG).hexdigest()}


def test_zipped_files_and_unknown_addresses(spark, tmp_path):
    both = [arc(1, [(b"unknown:", 1, LONG)]), arc(1, [(b"http://a.example/", 2, LONG), (b"unknown:", 3, b"")])]
    (tmp_path / "a.arc.gz").write_bytes(gzip.compress(both[0]) + gzip.compress(b"\n"))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(both[1]))
    captures = archives.read_arc(spark, str(tmp_path), "X-Key")
    path = new_location(spark, "warc")
    archives.convert(captures, path)
    rows = archives.read_warc(spark, path).collect()
    assert sorted((r.url or "", r.record_type, r.payload_bytes) for r in rows) == [
        ("", "response", 0), ("", "response", len(LONG)), ("http://a.example/", "revisit", len(LONG))]
    archives.convert(captures.limit(0), path + "-none")
    assert archives.read_warc(spark, path + "-none").collect() == []


def test_a_cut_file_is_an_error():
    with pytest.raises(ValueError):
        list(archives.arc_records(arc(1, [(b"http://a.example/", 1, LONG)])[:-20]))
