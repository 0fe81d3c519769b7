"""Token files and separator scans as exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidecast.llm import separators, token_files
from tidecast.session import new_location

END = 2


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def whole_ids(definition, text):
    return token_files._tokenizer(definition)[0].encode(text or "", add_special_tokens=False).ids


def test_elias_fano_round_trip():
    rng = random.Random(1)
    for n, top in ((0, 1), (1, 1), (1, 10**12), (500, 20), (3000, 10**7), (1000, 1000)):
        values = sorted(rng.randrange(top) for _ in range(n))
        data = token_files.EliasFano.encode(values)
        found = token_files.EliasFano(data)
        assert found.all().tolist() == values
        assert [found[i] for i in range(n)] == values
    assert len(data) * 8 < 1000 * 4 + 400


def test_single_documents_are_found_by_their_place(monkeypatch):
    rng = np.random.default_rng(6)
    ids = [rng.integers(0, 60_000, n).astype("<u2") for n in rng.integers(1, 300, 500)]
    names = [None, None, *sorted(rng.integers(-(10**9), 10**9, 498).tolist())]
    data = token_files.pack(names, [x.tobytes() for x in ids], 2)
    monkeypatch.delattr(token_files.EliasFano, "all")  # no list is decoded whole
    shard = token_files.Shard(data)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    for i in (499, 0, 1, 2, 250):
        name, start, found = shard[i]
        assert (name, start, found.tolist()) == (names[i], starts[i], ids[i].tolist())
    assert [x[0] for x in shard] == names and len(shard) == 500


def test_pieces_encode_as_whole_texts_do(definition, odd_texts):
    rng = random.Random(2)
    texts = odd_texts + ["".join(rng.choice(["a", "é", " ", " ", "\n", "'s", ".", "7", "　", "\x85", "<|endoftext|>"]) for _ in range(40)) for _ in range(500)]
    got = token_files.encode(pa.array(texts), definition, 2)
    assert [np.frombuffer(x, "<u2").tolist() for x in got] == [whole_ids(definition, x) for x in texts]


def test_files_return_every_document(spark, definition, odd_texts, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 3000)
    rows = [(7 * i - 29, text) for i, text in enumerate(odd_texts)] + [(None, "no id"), (5, "same id"), (5, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start")
    path = new_location(spark, "ids")
    token_files.write_token_files(docs, path, definition, END)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [r[0] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0]))]
    texts, start = dict(rows), 0
    for r in got:
        ids = np.array(whole_ids(definition, texts[r.doc_id]) + [END], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_documents_cross_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    expected = []
    for name, n, last in (("a", 1000, 9), ("b", 64, END), ("c", 1, END), ("d", 700, 5)):
        ids = np.where(rng.random(n) < 0.03, END, rng.integers(3, 60_000, n)).astype("<u2")
        ids[-1] = last
        (tmp_path / name).write_bytes(ids.tobytes())
        ends = [*np.flatnonzero(ids == END).tolist(), *([n] if last != END else [])]
        starts = [0, *[e + 1 for e in ends[:-1]]]
        expected += [(name, i, s, e - s, e < n) for i, (s, e) in enumerate(zip(starts, ends))]
    (tmp_path / "empty").write_bytes(b"")
    for block in (16, 64, 1 << 19):
        assert sorted(map(tuple, separators.document_lengths(spark, str(tmp_path), END, 2, block).collect())) == expected


def test_words_of_any_letters_and_signs(definition):
    texts = ["Été, naïve!? ... Straße; 日本語. привет: ªº µ ŉ a.b ,x « x » it's É'l ...", ".", " ,", "a", "é" * 50 + "."] * 2
    found = token_files.encode(pa.array(texts), definition, 2)
    assert [np.frombuffer(x, "<u2").tolist() for x in found] == [whole_ids(definition, x) for x in texts]
