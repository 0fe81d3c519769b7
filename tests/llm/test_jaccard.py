"""Components against all pairs compared, on made-up near copies."""

import random
import re

import numpy as np

from tidecast.llm.components import components
from tidecast.llm.jaccard import (
    keep_one_of_each, link_components, linked, maybe_linked, segment_count, segment_entries, size_bounds, sketch)


def plain(rows, percent=90):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def copies(rng):
    texts = []
    passage = [f"shared{i}" for i in range(30)]
    for base in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([4, 12, 40, 90, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(copy) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            texts.append(" ".join(copy + passage * (base % 3 == 0)))
    return texts


def test_components_match_all_pairs(spark, odd_texts):
    rng = random.Random(11)
    texts = odd_texts + ["One  two\tone Two one two", "ONE two", "one two", *copies(rng)]
    rng.shuffle(texts)
    rows = [(3 * i + 7, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 20
    for group_sets in (4000, 4):
        got = link_components(docs.selectExpr("*", "1 as node", "2 as component_id"), group_sets=group_sets)
        assert sorted(map(tuple, got.collect())) == expected
    kept = keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, c in expected if d == c)


def test_no_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, None), (4, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    assert sorted(map(str, link_components(docs).collect())) == sorted(
        ["Row(doc_id=None, n_shingles=2, component_id=4)", "Row(doc_id=None, n_shingles=0, component_id=None)"]
        + 2 * ["Row(doc_id=4, n_shingles=2, component_id=4)"])
    assert link_components(docs.limit(0)).count() == 0


def test_long_chains_and_hubs_connect(spark):
    edges = [(i, i + 1) for i in range(60)] + [(500, 500 + i) for i in range(1, 50)] + [(900, 900), (901, 902), (902, 901)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {500 + i: 500 for i in range(50)} | {901: 901, 902: 901}


def test_linked_sets_share_an_index_entry():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        bounds = size_bounds(400, percent)
        for _ in range(3000):
            union = rng.integers(0, 2**63, rng.integers(1, 300), dtype=np.uint64)
            apart = rng.integers(0, len(union) * (100 - percent) // 100 + 1)
            left = rng.integers(0, apart + 1)
            a, b = union[left:], np.concatenate([union[:left], union[apart:]])
            kind = np.searchsorted(bounds, min(len(a), len(b)), side="right") - 1
            count = segment_count(kind, bounds, percent)
            assert np.intersect1d(segment_entries(a, count, kind), segment_entries(b, count, kind)).size


def test_sketches_part_sets_that_only_share_a_passage_and_keep_every_link():
    rng = np.random.default_rng(8)
    passage = rng.integers(0, 2**63, 60, dtype=np.uint64)
    sets = []
    for base in range(80):
        own = np.concatenate([rng.integers(0, 2**63, rng.integers(190, 260), dtype=np.uint64), passage])
        sets += [np.unique(own[rng.integers(0, len(own) // 9 + 1) :]) for _ in range(1 + base % 4)]
    sets = [sets[i] for i in rng.permutation(len(sets))]
    for percent in (80, 90):
        exact = linked(sets, percent)
        found = maybe_linked([sketch(x) for x in sets], np.array([len(x) for x in sets]), percent)
        assert all(found[i] == found[r] for i, r in enumerate(exact))
        assert len(np.unique(found)) >= 80
