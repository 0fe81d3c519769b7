"""Benchmark overlap against a search for every window in every text."""

import random

from tidecast.llm.winnowing import drop_contaminated, overlaps, split_words


def plain(text, items):
    words = split_words(text)
    hit, found = set(), set()
    for item_id, item in items:
        other = split_words(item)
        n = min(13, len(other))
        for i in range(len(other) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == other[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(item_id)
    return len(words), len(hit), sorted(found)


def compare(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as overlap", "2 as item_id")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, sorted(r.overlap.item_ids)) for r in overlaps(docs, table).collect()}
    assert got == {i: plain(text, items) for i, text in enumerate(texts)}
    return docs, table


def test_every_shared_window_is_found(spark, odd_texts):
    rng = random.Random(3)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "é", "7", "x1", "the"]) + rng.choice(["", "", str(rng.randrange(9))])
    items = [(i, " ".join(word() for _ in range(rng.choice([13, 14, 20, 45])))) for i in range(12)] + [(11, "one more text " * 5), (50, None), (51, "...")]
    texts = odd_texts[:-1]
    for _ in range(80):
        words = [word() for _ in range(rng.randrange(60))]
        source = split_words(rng.choice(items[:12])[1])
        start = rng.randrange(len(source))
        piece = source[start : start + rng.randrange(10, 20)]
        at = rng.randrange(len(words) + 1)
        texts.append(", ".join(words[:at] + piece + words[at:]).upper().replace("É", "é"))
    docs, table = compare(spark, texts, items)
    assert drop_contaminated(docs.drop("overlap"), table).columns == ["doc_id", "text", "item_id"]


def test_short_items_count_as_one_window(spark, odd_texts):
    compare(spark, odd_texts[:-1], [(1, "one two"), (2, "k"), (3, "c d e f g h"), (4, "one"), (5, "x y z x y z x y z x y z x y z")])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r.overlap)[:2] for r in overlaps(docs, none).orderBy("doc_id").collect()] == [(2, 0), (0, 0)]
    assert overlaps(docs.limit(0), none).count() == 0
