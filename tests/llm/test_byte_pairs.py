"""Recursive merging against the tiktoken library."""

import base64
import hashlib
import os
import random

import pytest

from tidecast.llm import byte_pairs
from tidecast.llm.pieces import PATTERN


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def test_ids_and_decoded_texts(spark, ranks, odd_texts):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN.pattern, mergeable_ranks=table, special_tokens={})
    rng = random.Random(6)
    signs = ["a", "th", "é", " ", " ", "\n", "'s", "...", "7", "　", "\x85", "\x1c", "日", "<|endoftext|>"]
    texts = [x if x is None else x.replace("w" * 5000, "w" * 300) for x in odd_texts] + ["".join(rng.choice(signs) for _ in range(40)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as found")
    expected = {i: plain.encode_ordinary(text or "") for i, text in enumerate(texts)}
    coded = byte_pairs.with_ids(docs, ranks)
    assert {r.doc_id: r.ids for r in coded.collect()} == expected
    assert {r.doc_id: r.text for r in byte_pairs.with_text(coded.drop("text"), ranks).collect()} == {i: x or "" for i, x in enumerate(texts)}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert {tuple(r) for r in byte_pairs.digests(docs, ranks).collect()} == {
        (i, len(ids), sha(" ".join(map(str, ids))), sha(texts[i] or "")) for i, ids in expected.items()}
    assert byte_pairs.digests(docs.limit(0), ranks).count() == 0
