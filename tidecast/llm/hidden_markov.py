"""Hidden Markov language model over a corpus's own vocabulary.

A latent state, such as a language or a register, emits words, and every word has its own
chance in every state. These chances stay in Spark tables, which grow with the vocabulary:
words are dealt into groups by hash, and each block of texts sends and gets one array per group.
Baum-Welch runs as two steps per round: blocks count expected events over their texts, and
groups add up the counts of their words and return them to the blocks that hold the words.
Scoring runs the scaled forward recursion over each whole text, which gives its exact likelihood.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.session import Steps, checkpoint_dir, release_shuffles, ship_package

STATES = 6
ROUNDS = 5
#: Training cuts texts into pieces of this many tokens, so that they advance together; scoring never cuts.
PIECE = 128
#: A group of words has about this many entries, each a word in a block.
GROUP_ENTRIES = 250_000
SEED = 7


def encode_block(texts: pa.Array, training: pa.Array) -> dict:
    """One row for a batch of texts: local vocabulary, its training counts, and tokens as places in it.

    The vocabulary is in the order of the words' hashes, so that a group of words is a slice of it.
    Tokens are words between ASCII white space, ASCII capitals lowered, and one end token ('') per text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = split.flatten().dictionary_encode()
    words, codes = flat.dictionary.to_pylist(), flat.indices.to_numpy().astype(np.uint32)
    owner = np.repeat(np.arange(len(counts)), counts)
    if "" in words:  # texts without words
        real = codes != words.index("")
        codes, owner = codes[real], owner[real]
    words = [*words, ""]
    counts = np.bincount(owner, minlength=len(texts))
    codes = np.insert(codes, np.cumsum(counts), len(words) - 1)
    known = np.repeat(training.to_numpy(zero_copy_only=False), counts + 1)
    hashes = np.array([zlib.crc32(word.encode()) for word in words], dtype="<u4")
    order = np.argsort(hashes, kind="stable")
    codes = np.argsort(order)[codes]
    return {"lengths": counts + 1, "tokens": codes.astype("<u4").tobytes(), "hashes": hashes[order].tobytes(),
            "words": [words[i] for i in order], "counts": np.bincount(codes[known], minlength=len(words))}


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    for i, batch in enumerate(batches):
        if len(batch):
            row = encode_block(batch["text"], batch["training"])
            yield pa.RecordBatch.from_pylist([row | {
                "block": (TaskContext.get().partitionId() << 32) | i, "doc_ids": batch["doc_id"].to_pylist(), "training": batch["training"].to_pylist()}], BLOCK)


BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
                   ("tokens", pa.binary()), ("hashes", pa.binary()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def expected_counts(sequences: np.ndarray, filled: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray,
                    emitted: np.ndarray | None = None) -> tuple:
    """Expected starts, moves and emissions of pieces (rows of kinds); ``filled`` marks the real tokens.

    Emissions are added to ``emitted`` if given, since a table of a block's vocabulary is large.
    """
    steps, n = sequences.shape[1], len(sequences)
    chance = np.where(filled.T[:, :, None], emit.T[sequences.T], 1.0)
    forward, scale = np.empty((steps, n, len(start))), np.empty((steps, n, 1))
    now = start * chance[0]
    for t in range(steps):
        if t:
            now = (forward[t - 1] @ move) * chance[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        forward[t] = now / scale[t]
    back, moves = np.ones((n, len(start))), np.zeros_like(move)
    state = np.empty_like(forward)
    state[-1] = forward[-1]
    for t in range(steps - 1, 0, -1):
        ahead = chance[t] * back / scale[t]
        moves += forward[t - 1].T @ (ahead * filled[:, t, None])
        back = ahead @ move.T
        state[t - 1] = forward[t - 1] * back
    real = filled.T.ravel()
    kinds = sequences.T.ravel()[real]
    emitted = np.zeros(emit.shape) if emitted is None else emitted
    for s, total in enumerate(emitted):
        total += np.bincount(kinds, state[:, :, s].ravel()[real], len(total))
    return state[0].sum(axis=0), moves * move, emitted


def log10_likelihood(kinds: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each sequence of kinds; sequences lie one after the other."""
    order = np.argsort(-lengths, kind="stable")
    first, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    found, by_kind = np.zeros(len(lengths)), np.ascontiguousarray(emit.T)
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    now = np.broadcast_to(start, (len(sizes), len(start)))
    for t, n in enumerate(alive.tolist()):
        now = (now[:n] @ move if t else now[:n]) * by_kind[kinds[first[:n] + t]]
        scale = now.sum(axis=1)
        found[:n] += np.log10(scale)
        now = now / scale[:, None]
    out = np.empty_like(found)
    out[order] = found
    return out


def _pieces(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training texts of a block as matrices of tokens and of which places are filled."""
    kinds = np.frombuffer(row["tokens"], "<u4")
    lengths = np.array(row["lengths"])
    first, training = np.cumsum(lengths) - lengths, np.array(row["training"], dtype=bool)
    first, lengths = first[training], lengths[training]
    many = -(-lengths // PIECE)
    part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    starts, left = np.repeat(first, many) + part * PIECE, np.repeat(lengths, many) - part * PIECE
    for i in range(0, len(starts), 1024):
        filled = np.arange(PIECE) < left[i : i + 1024, None]
        yield kinds[np.minimum(starts[i : i + 1024, None] + np.arange(PIECE), len(kinds) - 1)], filled


def _placed(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` checkpointed in partitions by ``key``, so that joins on it find them in place."""
    conf = rows.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan does not tell how its result is partitioned
    try:
        return rows.repartition(int(conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key).checkpoint()
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _slices(hashes: bytes, groups: int) -> Iterator[tuple[int, int, int]]:
    """Group, first and last place of every group of words that a block holds."""
    group = np.frombuffer(hashes, "<u4").astype(np.uint64) * np.uint64(groups) >> np.uint64(32)
    found, first = np.unique(group, return_index=True)
    yield from zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(group)])


def _link(rows: pa.Table) -> pa.Table:
    """Places of each block's words in the sorted vocabulary of their group, and their training counts in all blocks."""
    words = pa.concat_arrays(pc.list_flatten(rows["words"]).chunks).dictionary_encode()
    rank = np.argsort(pc.sort_indices(words.dictionary).to_numpy())
    places = rank[words.indices.to_numpy()]
    totals = np.bincount(places, pc.list_flatten(rows["counts"]).to_numpy()).astype("<i8")
    ends = np.cumsum(pc.list_value_length(rows["words"]).to_numpy())[:-1]
    once = np.arange(len(rows)) == 0
    return pa.table({
        "group": rows["group"], "block": rows["block"], "places": [x.astype("<u4").tobytes() for x in np.split(places, ends)],
        "totals": [x.tobytes() for x in np.split(totals[places], ends)], "n": once * totals.sum(), "v": once * (totals > 0).sum()})


def _first_guess(states: int):
    """Training counts of a group's words, shared out among the states at random."""
    def guess(links: pa.Table) -> pa.Table:
        places = [np.frombuffer(x, "<u4") for x in links["places"].to_pylist()]
        rng = np.random.default_rng([SEED, links["group"][0].as_py()])
        share = np.exp(rng.normal(0, 0.5, (max(int(x.max()) for x in places) + 1, states))) / states
        counts = [np.frombuffer(x, "<i8")[:, None] * share[at] for at, x in zip(places, links["totals"].to_pylist())]
        return pa.table({"group": links["group"], "block": links["block"], "expected": [x.astype("<f4").tobytes() for x in counts]})
    return guess


def _add_up(states: int):
    """Expected counts of a group's words over all blocks, for each block that holds them.

    Blocks send all states but the last, which has what is left of a word's count.
    """
    def add(links: pa.Table, found: pa.Table) -> pa.Table:
        places = dict(zip(links["block"].to_pylist(), [np.frombuffer(x, "<u4") for x in links["places"].to_pylist()]))
        total = np.zeros((max(int(x.max()) for x in places.values()) + 1, states))
        for block, x in sorted(zip(found["block"].to_pylist(), found["expected"].to_pylist())):
            total[places[block], :-1] += np.frombuffer(x, "<f4").reshape(len(places[block]), states - 1)
        for block, x in zip(links["block"].to_pylist(), links["totals"].to_pylist()):
            total[places[block], -1] = np.frombuffer(x, "<i8")
        total[:, -1] = np.maximum(total[:, -1] - total[:, :-1].sum(axis=1), 0)
        return pa.table({"group": links["group"], "block": links["block"], "expected": [total[x].astype("<f4").tobytes() for x in places.values()]})
    return add


def _of_block(parts: pa.Table, name: str, kind: str) -> np.ndarray:
    """The values of all words of a block, from its groups."""
    return np.frombuffer(b"".join(x for _, x in sorted(zip(parts["group"].to_pylist(), parts[name].to_pylist()))), kind)


def chances(expected: np.ndarray, sizes: np.ndarray, n: int, v: int) -> np.ndarray:
    """Chance of each word (columns) in each state (rows), from its expected counts and those of all words.

    A word without a preference, or never seen in training, has the same chance (c+1)/(n+v+1) in every state.
    """
    found = expected * (n / np.maximum(sizes, 1e-9))
    found += 1
    found /= n + v + 1
    return found.T


EXPECTED = "group long, block long, expected binary"


def fit(blocks: DataFrame, links: DataFrame, groups: int, n: int, v: int, states: int = STATES, rounds: int = ROUNDS) -> tuple:
    """Start and move tables, expected count of each state, and those of each block's words, after ``rounds`` of Baum-Welch."""
    start, move = np.full(states, 1 / states), np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98 if states > 1 else 1.0)
    sizes = np.full(states, n / states)
    expected = links.select("group", "block", "places", "totals").groupBy("group").applyInArrow(_first_guess(states), EXPECTED)
    texts = blocks.select("block", "training", "lengths", "tokens", "hashes").groupBy("block")
    steps = Steps(blocks.sparkSession, "expected-counts")
    for _ in range(rounds):
        def count(block: pa.Table, parts: pa.Table, *, start=start, move=move, sizes=sizes) -> pa.Table:
            row = block.to_pylist()[0]
            emit = chances(_of_block(parts, "expected", "<f4").reshape(-1, states), sizes, n, v)
            started, moved, emitted = np.zeros(states), np.zeros((states, states)), np.zeros(emit.shape)
            for sequences, filled in _pieces(row):
                begun, went, _ = expected_counts(sequences, filled, start, move, emit, emitted)
                started += begun
                moved += went
            by_word, found = emitted.T[:, :-1].astype("<f4"), list(_slices(row["hashes"], groups))
            sums = np.concatenate([started, moved.ravel(), emitted.sum(axis=1)]).tolist()
            return pa.table({"group": [g for g, _, _ in found], "block": [row["block"]] * len(found),
                             "expected": [by_word[a:b].tobytes() for _, a, b in found],
                             "sums": pa.array([sums] + [[]] * (len(found) - 1), pa.list_(pa.float64()))})

        counted = steps.keep(texts.cogroup(expected.groupBy("block")).applyInArrow(count, f"{EXPECTED}, sums array<double>"))
        found = np.zeros(2 * states + states**2)
        # As many rows as the small tables have cells, whatever the corpus.
        for place, x in counted.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
            found[place] = x
        started, moved, sizes = np.split(found, [states, states + states**2])
        start = (started + 1) / (started + 1).sum()
        move = moved.reshape(move.shape) + 1
        move /= move.sum(axis=1, keepdims=True)
        expected = links.select("group", "block", "places", "totals").groupBy("group").cogroup(
            counted.select("group", "block", "expected").groupBy("group")).applyInArrow(_add_up(states), EXPECTED)
        release_shuffles(blocks.sparkSession)  # disks hold those of one round or two
    return start, move, sizes, steps.keep(expected)


def score(docs: DataFrame, training: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    The rows where ``training`` is true teach the model. base_score sums log10((c+1)/(N+V+1))
    over the tokens, score is the model's log10 probability of the text. All words never
    seen in training share one chance. A null or empty text is its end token.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    steps = Steps(spark, "encoded-texts")
    encoded = steps.keep(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(
        _encode, "block long, doc_ids array<long>, training array<boolean>, lengths array<long>, tokens binary, hashes binary, words array<string>, counts array<long>"))
    blocks = _placed(encoded.drop("words", "counts"), "block")
    groups = -(-(encoded.agg(F.sum(F.size("words"))).first()[0] or 1) // GROUP_ENTRIES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (block, hashes) in enumerate(zip(batch["block"].to_pylist(), batch["hashes"].to_pylist())):
                words, counts = batch["words"][i].values, batch["counts"][i].values
                for group, a, b in _slices(hashes, groups):
                    yield pa.record_batch({"group": [group], "block": [block], "words": pa.array([words[a:b].to_pylist()], pa.list_(pa.string())),
                                           "counts": pa.array([counts[a:b].to_pylist()], pa.list_(pa.int64()))})

    links = _placed(encoded.select("block", "hashes", "words", "counts").mapInArrow(deal, "group long, block long, words array<string>, counts array<long>").groupBy(
        "group").applyInArrow(_link, "group long, block long, places binary, totals binary, n long, v long"), "group")
    n, v = (int(x or 0) for x in links.agg(F.sum("n"), F.sum("v")).first())
    steps.end()  # the words are needed no more
    release_shuffles(spark)
    start, move, sizes, expected = fit(blocks, links, groups, n, v, states, rounds)

    def texts(block: pa.Table, parts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        c = _of_block(parts, "totals", "<i8")
        emit = chances(_of_block(parts, "expected", "<f4").reshape(-1, states), sizes, n, v)
        tokens, lengths = np.frombuffer(row["tokens"], "<u4"), np.array(row["lengths"])
        first = np.cumsum(lengths) - lengths
        total = lambda values: np.add.reduceat(values[tokens], first)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "training": pa.array(row["training"]), "n_tokens": lengths, "n_known": total((c > 0).astype(np.int64)),
            "train_tokens": np.full(len(lengths), n), "base_score": total(np.log10((c + 1) / (n + v + 1))),
            "score": log10_likelihood(tokens, lengths, start, move, emit)})

    known = expected.join(links.select("group", "block", "totals"), ["group", "block"])
    return blocks.select("block", "doc_ids", "training", "lengths", "tokens").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        texts, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
