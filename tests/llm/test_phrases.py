"""Phrase mining against plain counts of all n-grams."""

import random
import re
from collections import Counter

import pyarrow as pa

from tidecast.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase int"


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    out = {}
    for (lang, words), a in counts.items():
        inside = lambda long: any(long[i : i + len(words)] == words for i in range(len(long) - len(words) + 1))
        if len(words) < 2 or a < least or any(
                code == lang and len(other) > len(words) and b >= least and b >= a and inside(other) for (code, other), b in counts.items() if b >= least):
            continue
        score, _, l, r = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k, counts[lang, words[:k]], counts[lang, words[k:]])
                             for k in range(1, len(words)))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, totals[lang]))
    return sorted((lang, i + 1, phrase.decode(), -a, l, r, n, -score)
                  for lang, found in out.items() for i, (score, a, phrase, l, r, n) in enumerate(sorted(found)[:top]))


def found(spark, rows, least, top):
    return sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top).collect()))


def test_random_texts(spark):
    rng = random.Random(5)
    fixed = ["New York city", "as soon as possible", "é ü ß", "in the long run today", "a b"]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("the a of New é x y".split()) for _ in range(rng.randrange(0, 60))]
        text = "".join(part + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for part in parts)
        rows.append((i, rng.choice(["en", "de", None]), text, 0))
    want = plain(rows, 12, 15)
    assert len(want) > 30 and any(len(r[2].split()) == 5 for r in want)
    assert found(spark, rows, 12, 15) == want


def test_odd_rows(spark, odd_texts):
    rows = [(None if i % 5 == 0 else i // 2, "x", text, 1) for i, text in enumerate(odd_texts * 2)]
    want = plain(rows, 4, 2000)
    assert want and found(spark, rows, 4, 2000) == want


def test_words_that_name_languages(spark):
    rows = [(i, lang, text, 0) for i, (lang, text) in enumerate([("de", "der en, der en. en"), ("en", "the de, the de. de de")] * 4)]
    want = plain(rows, 4, 10)
    assert {r[2] for r in want} == {"der en", "the de", "de de"} and found(spark, rows, 4, 10) == want


def test_empty_table(spark):
    assert found(spark, [], 2, 5) == []


def test_long_batches_are_counted_in_parts():
    texts = pa.array(["a " * 1_000_000, None, "b " * 1_500_000, "c", "d " * 1_200_000, ""])
    batch = pa.record_batch({"doc_id": pa.array(range(6)), "text": texts})
    parts = list(phrases.parts_of(iter([batch])))
    assert [part["doc_id"].to_pylist() for part in parts] == [[0, 1], [2, 3], [4, 5]]
