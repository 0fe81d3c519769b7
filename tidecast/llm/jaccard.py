"""Exact Jaccard join of documents by their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of ``percent``
or more; documents joined by links form a component.

1. Documents with equal sets are one set from here on.
2. Index. Sizes fall into classes so wide that only neighbouring classes can link. A
   set is cut by hash into one segment more than two linked sets of that size can have
   differences, so linked sets share a whole segment. A list of the index holds the
   sets with one content at one segment position; the lists of other positions and
   sizes are skipped as blocks. A passage that many documents share meets other words
   in their segments, so it makes no long lists. A segment with one shingle or none
   says too little, so its list also asks for the next segment, give or take a shingle.
   That loses no link: of linked sets' equal segments, one at least is followed by a
   segment with one difference or none, else there were more differences than allowed.
3. Sets that lists of one size class connect form groups. A passage that many documents
   share can still connect them, so groups may grow with the corpus. They are therefore
   compared by sketches first, a few bytes a set: a sketch holds for every bit whether an
   odd number of shingles fall on it, so two sketches differ in no more bits than their sets
   in shingles. Only sets that sketches leave connected go on, and these really are near copies.
4. The texts of what is left are compared. A task keeps, for the set at hand, its overlap
   with every set of the group. It then moves on to the most similar set left and derives
   that set's overlaps from them: only shingles that one of the two has are looked up.

Large groups are dealt into slots, and every two slots meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.llm.components import components
from tidecast.llm.pieces import slices
from tidecast.session import new_location, ship_package

SHINGLE = 3
PERCENT = 90
#: Sets of a group that one task compares; more are dealt into slots of half as many.
GROUP_SETS = 3000
#: Sketches that a task compares for each text it could: they take far less room and time.
SKETCHES_PER_TEXT = 10
#: Bits of the smallest sketch. Larger sets have one for each shingle, rounded up to a power of two.
SKETCH_BITS = 256


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, ASCII capitals lowered.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    found = []
    for block in spans.blocks(texts):
        starts, ends = block.runs(spans.SPACED[block.data])
        owner = block.owner(starts)
        words = block.hashes(starts, ends, spans.LOWER_CODES)
        counts = spans.per_text(owner, len(block))
        grams, at = spans.grams(words, owner, size)
        bounds = np.searchsorted(owner[at], np.arange(len(block) + 1))
        sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        for n in range(1, size):
            grams, at = spans.grams(words, owner, n)
            short = counts[owner[at]] == n
            for gram, text in zip(grams[short], owner[at][short]):
                sets[text] = np.array([gram + np.uint64(n)], dtype=np.uint64)
        found += sets
    return found


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit value for a whole set."""
    size = np.array([len(shingles)], dtype=np.uint64)  # arrays wrap around without a warning
    return int(spans.mix(shingles.sum(dtype=np.uint64, keepdims=True) + size * spans.BASE).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """For every bit whether an odd number of shingles fall on it."""
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    places = (spans.mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(bool), bitorder="little").tobytes()


def size_bounds(largest: int, percent: int = PERCENT) -> list[int]:
    """Least size of each class: a linked set is at most one class away."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return [*bounds, bounds[-1] * 100 // percent + 1]


def segment_count(kind: int, bounds: list[int], percent: int = PERCENT) -> int:
    """One more than the differences between linked sets whose smaller one is in class ``kind``."""
    small = bounds[kind + 1] - 1
    return (small + small * 100 // percent) * (100 - percent) // (100 + percent) + 1


def segment_entries(shingles: np.ndarray, count: int, scheme: int) -> np.ndarray:
    """Index entries of a set cut into ``count`` segments; sets with fewer differences than that share one."""
    segment = (shingles % np.uint64(count)).astype(np.int64)
    hashed = spans.mix(shingles)
    sums = np.zeros(count, dtype=np.uint64)
    np.add.at(sums, segment, hashed)
    place = np.arange(count, dtype=np.uint64) * spans.GRAM_CODES[0] + np.array([scheme], dtype=np.uint64) * spans.GRAM_CODES[1]
    whole = spans.mix(sums + place)
    thin = (np.bincount(segment, minlength=count) <= 1) & (count > 1)
    before = (segment - 1) % count
    dropped = thin[before]
    following = np.concatenate([np.roll(sums, -1)[thin], sums[segment[dropped]] - hashed[dropped]])
    thin_part = np.concatenate([whole[thin], whole[before[dropped]]])
    return np.concatenate([whole[~thin], spans.mix(thin_part + spans.mix(following + spans.GRAM_CODES[1]))]).view(np.int64)


def set_rows(texts: pa.Array, size: int = SHINGLE, percent: int = PERCENT) -> pa.Array:
    """Struct of set size, set key, size class and sketch of each text."""
    sizes, nodes, kinds, sketches = [], [], [], []
    for part in slices(texts):
        sets = shingle_sets(part, size)
        bounds = size_bounds(max(map(len, sets), default=1), percent)
        sizes += [len(x) for x in sets]
        nodes += [set_key(x) if len(x) else None for x in sets]
        kinds += (np.searchsorted(bounds, [len(x) for x in sets], side="right") - 1).tolist()
        sketches += [sketch(x) if len(x) else None for x in sets]
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(kinds, pa.int32()), pa.array(sketches, pa.binary())],
        names=["n_shingles", "node", "kind", "sketch"])


def index_rows(texts: pa.Array, size: int = SHINGLE, percent: int = PERCENT) -> pa.RecordBatch:
    """(entry, node, scheme): entries of the index, the keys of the sets that hold them and the size class they stand for.

    Of sets of these texts that share an entry only the first keeps it. Each other one
    gets an entry of its own, which it shares with those first ones. So an entry has one
    row at most from every call, however many near copies there are, and connects as before.
    """
    sets = {set_key(x): x for x in shingle_sets(texts, size) if len(x)}
    bounds = size_bounds(max(map(len, sets.values()), default=1), percent)
    entries, nodes, schemes = [np.empty(0, dtype=np.int64)], [0], [0]
    for node, shingles in sets.items():
        kind = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
        for scheme in range(max(kind - 1, 0), kind + 1):
            entries.append(segment_entries(shingles, segment_count(scheme, bounds, percent), scheme))
            nodes.append(node)
            schemes.append(scheme)
    nodes, schemes = np.array(nodes, dtype=np.int64), np.array(schemes, dtype=np.int32)
    holder = np.repeat(np.arange(len(nodes)), [len(x) for x in entries])
    entries, first, place = np.unique(np.concatenate(entries), return_index=True, return_inverse=True)
    first = holder[first]
    other = holder != first[place]
    pairs = np.unique(holder[other] * len(nodes) + first[place[other]])
    late, early = pairs // len(nodes), pairs % len(nodes)
    own = spans.mix(nodes.view(np.uint64) + schemes.astype(np.uint64) * spans.GRAM_CODES[2]).view(np.int64)
    again = np.unique(late)
    holder = np.concatenate([first, again, early])
    return pa.record_batch({"entry": np.concatenate([entries, own[again], own[late]]), "node": nodes[holder], "scheme": schemes[holder]})


def maybe_linked(sketches: list[bytes], sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set the place of a set that it is connected with by pairs whose sketches do not rule out a link."""
    lengths = np.array([len(x) for x in sketches])
    # Halves of a longer sketch add up to the shorter one of the same set.
    words = np.empty((lengths.min() // 8, len(sketches)), dtype=np.uint64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        whole = np.frombuffer(b"".join(sketches[i] for i in at), dtype=np.uint64)
        words[:, at] = np.bitwise_xor.reduce(whole.reshape(len(at), -1, len(words)), axis=1).T
    order, sizes, root = np.arange(len(sizes)), sizes.copy(), np.empty(len(sizes), dtype=np.int64)
    end = 0  # sets before this place are reached, and those from ``at`` on still look for others
    for at in range(len(order)):
        if at == end:
            start, end = order[at], end + 1
        root[order[at]] = start
        apart = np.zeros(len(order) - end, dtype=np.int64 if len(words) > 500 else np.uint16)
        for word in words:
            apart += np.bitwise_count(word[end:] ^ word[at])
        most = (sizes[end:] + sizes[at]) * (100 - percent) // (100 + percent)
        for found in (end + np.flatnonzero(apart <= most)).tolist():
            for values in (order, sizes, *words):
                values[end], values[found] = values[found], values[end]
            end += 1
    return root


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the place of the first set that links connect it with."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    # One sort gives the lists, and large arrays go as soon as they are used: groups can fill a task's memory.
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    del shingles
    starts = np.append(np.flatnonzero(first), len(first))
    codes = np.empty(len(first), dtype=np.int32)
    codes[order] = np.cumsum(first, dtype=np.int32) - 1
    holders = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    del order, first
    codes = np.split(codes, np.cumsum(sizes)[:-1])

    def overlaps(shingles: np.ndarray) -> np.ndarray:
        first, count = starts[shingles], starts[shingles + 1] - starts[shingles]
        skip = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        return np.bincount(holders[skip + np.arange(len(skip))], minlength=n)

    root, left = np.arange(n), np.ones(n, dtype=bool)
    at, shared = 0, overlaps(codes[0])
    while True:
        left[at] = False
        roots = np.unique(root[100 * shared >= percent * (sizes[at] + sizes - shared)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
        if not left.any() or not root.any():
            return root
        following = int(np.argmax(np.where(left, shared, -1)))
        gone = np.setdiff1d(codes[at], codes[following], assume_unique=True)
        new = np.setdiff1d(codes[following], codes[at], assume_unique=True)
        if len(gone) + len(new) < len(codes[following]):
            shared = shared + overlaps(new) - overlaps(gone)
        else:
            shared = overlaps(codes[following])
        at = following


def dealt(members: DataFrame, most: int) -> DataFrame:
    """``members`` (root, node and more) once for every task (root, i, j) that compares them with others of their group.

    A group of more than ``most`` is cut into slots of half as many, and every two slots meet in a task.
    """
    n = F.col("n")
    slots = members.groupBy("root").agg(F.count("*").alias("n")).where(n > 1).select(
        "root", F.when(n <= most, 1).otherwise(F.ceil(2 * n / most)).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("node"), F.col("slots")).cast("int")
    others = F.when(F.col("slots") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("slots") - 1), F.col("slot")))
    return members.join(slots, "root").withColumn("slot", slot).withColumn("other", F.explode(others)).select(
        *members.columns, F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"))


def _pairs(nodes: list[int], roots: np.ndarray) -> pa.Table:
    """(a, b): every node and the one at its root's place."""
    a = np.array(nodes, dtype=np.int64)
    other = roots != np.arange(len(a))
    return pa.table({"a": a[other], "b": a[roots[other]]})


def link_components(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, group_sets: int = GROUP_SETS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the least doc_id that links reach, the row's own included. A text
    without words links with nothing. Null ids are allowed but never name a component
    that has another id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    describe = F.arrow_udf(lambda texts: set_rows(texts, size, percent), "struct<n_shingles:bigint,node:bigint,kind:int,sketch:binary>")
    # Read several times below, and far smaller than the texts.
    stored = new_location(spark, "shingle-sets")
    docs.select("doc_id", describe("text").alias("x")).select("doc_id", "x.*").write.parquet(stored)
    index = spark.read.parquet(stored)
    sets = index.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *[F.first(name).alias(name) for name in ("n_shingles", "kind", "sketch")])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                yield index_rows(part, size, percent)

    lists = docs.select("text").mapInArrow(entries, "entry long, node long, scheme int")
    connected = lists.withColumn("low", F.min("node").over(Window.partitionBy("entry"))).where("node > low")
    # A set takes part once for each of its size classes, so that groups do not grow from class to class.
    groups = components(connected.select(F.xxhash64("node", "scheme").alias("a"), F.xxhash64("low", "scheme").alias("b")))

    classes = sets.select("node", "n_shingles", "sketch", "kind", F.explode(F.array("kind", F.col("kind") - 1)).alias("scheme"))
    members = classes.withColumn("member", F.xxhash64("node", "scheme")).join(groups.withColumnRenamed("node", "member"), "member")
    # Where all sets of a group are of the upper class, their own class compares them already.
    own = members.where("kind = scheme").select("root").distinct()
    sketched = dealt(members.join(own, "root", "left_semi").select("root", "node", "n_shingles", "sketch"), SKETCHES_PER_TEXT * group_sets)

    def compare_sketches(group: pa.Table) -> pa.Table:
        return _pairs(group["node"].to_pylist(), maybe_linked(group["sketch"].to_pylist(), group["n_shingles"].to_numpy(), percent))

    near = components(sketched.groupBy("root", "i", "j").applyInArrow(compare_sketches, "a long, b long"))
    wanted = dealt(near.join(sets.select("node", "first_id"), "node"), group_sets).groupBy("first_id").agg(
        F.collect_set(F.struct("node", "root", "i", "j")).alias("places"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).select(
        "text", F.explode("places").alias("place")).select("text", "place.*")

    def compare(group: pa.Table) -> pa.Table:
        found = {}
        for node, shingles in zip(group["node"].to_pylist(), shingle_sets(group["text"].combine_chunks(), size)):
            if len(shingles) and set_key(shingles) == node:  # else another text under the same id
                found[node] = shingles
        return _pairs(list(found), linked(list(found.values()), percent) if len(found) > 1 else np.arange(len(found)))

    links = components(texts.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long"))
    joined = sets.select("node", "first_id").join(links, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"))
    named = joined.join(joined.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("node", "component_id")
    return index.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each component, that with the least doc_id, with the columns of ``docs``.

    Exact repeats of a row are one row. Other rows that share a doc_id stay or go together.
    """
    found = link_components(docs, size, percent)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").distinct()
