"""Removal of repeated passages against a plain loop over all windows."""

import random

import pytest

from tidecast.llm import repeats

SCHEMA = "doc_id long, text string"


def plain(rows, window):
    """(doc_id, words, removed words, kept text) by comparing every window with every other."""
    split = [(i, (text or "").encode().split()) for i, text in rows]
    least = {}
    for i, words in split:
        if i is not None:
            for at in range(len(words) - window + 1):
                key = tuple(words[at : at + window])
                least[key] = min(least.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and least[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def found(spark, rows, window):
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), window).collect()
    for r in got:
        assert sum(b - a for a, b in r["removed"]) == r["n_removed"]
    return sorted([(r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got], key=repr)


@pytest.mark.parametrize("window", [50, 12, 3])
def test_passages_between_random_texts(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["Ein", "ein", "é", "x", "long-word", "7,5"]) + str(rng.randrange(30))
    shared = [[word() for _ in range(rng.randrange(window - 1, 4 * window))] for _ in range(6)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(rng.randrange(1, 4)):
            words += [word() for _ in range(rng.randrange(0, window))]
            part = rng.choice(shared)
            words += part[rng.randrange(0, 5) : len(part) - rng.randrange(0, 5)]
        rows.append((i - 3, rng.choice([" ", "\n", " \t "]).join(words)))
    want = plain(rows, window)
    assert any(0 < r[2] < r[1] for r in want)
    assert found(spark, rows, window) == want


def test_odd_rows(spark, odd_texts):
    rows = [(i, text) for i, text in enumerate(odd_texts)]
    rows += [(5, "other text under a known id " * 9), (5, "other text under a known id " * 9), (99, "other text under a known id " * 9)]
    rows += [(None, "other text under a known id " * 9), (None, None), (100, "a a " * 400), (101, "a " * 90), (102, odd_texts[-1] + "more")]
    assert found(spark, rows, 6) == plain(rows, 6)


def test_empty_table(spark):
    assert found(spark, [], 5) == []
