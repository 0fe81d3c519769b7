"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its leaf texts. A bidirectional LSTM reads, for each, the
path of tags above it and its hashed words, and says whether it belongs to the article. It
sees the whole page before it labels any block. It learns from pages that mark up their own
article, and labels pages whether they do or not.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import spans
from tidecast.session import ship_package

#: A tag, comment or part without text. As in browsers, what is not closed runs to the end of the page,
#: and a quote opens a value only after an equals sign; so no part of a page is read twice.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags within a line of text; every other tag ends the block before it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose end may be left out: a new one ends the open one.
OPTIONAL = frozenset("p li dt dd tr td th option".split())
#: Names in tags, classes and ids that mark the article, and parts that never belong to it.
ARTICLE = frozenset("article main".split())
APART = frozenset("nav header footer aside form head title menu sidebar ad ads advert comment comments notice cookie banner button select".split())

PATH_PLACES, WORD_PLACES = 64, 32
INPUTS = PATH_PLACES + WORD_PLACES + 3
HIDDEN = 16
#: Most pages that the labeller learns from.
TRAINING_PAGES = 400
#: Most blocks that advance together, with their padding; a longer page goes alone.
TOGETHER = 200_000


def read_blocks(page: str | None) -> list[tuple[frozenset[str], str, float]]:
    """(names on the tag path, text, share of linked characters) of each leaf text in page order."""
    found, text, at, linked = [], [], 0, 0
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    n_open: Counter[str] = Counter()
    page = page or ""

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) * (n_open["a"] > 0)

    def flush() -> None:
        nonlocal linked
        whole = "".join(text)
        clean = " ".join(html.unescape(whole).split())
        if clean:
            found.append((stack[-1][1], clean, linked / len(whole)))
        text.clear()
        linked = 0

    def close(tag: str) -> None:
        name = None
        while name != tag:
            name = stack.pop()[0]
            n_open[name] -= 1

    for match in TAG.finditer(page):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag in ("br", "img"):
            add(" ")
        if match[2]:
            if n_open[tag]:
                close(tag)
        elif tag not in VOID and not match[4].rstrip().endswith("/"):
            if tag in OPTIONAL and n_open[tag] and next(name for name, _ in reversed(stack) if name not in INLINE) == tag:
                close(tag)
            path = stack[-1][1]
            if tag not in INLINE:
                marks = " ".join(a or b or c for a, b, c in MARKS.findall(match[4])) if match[4] else ""
                names = {tag, *re.split(r"[\s_-]+", marks.lower())} if marks else {tag}
                path = path if names <= path else path | names
            stack.append((tag, path))
            n_open[tag] += 1
    add(page[at:])
    flush()
    return found


@lru_cache(maxsize=100_000)
def _places(path: frozenset[str]) -> tuple[int, ...]:
    return tuple(zlib.crc32(name.encode()) % PATH_PLACES for name in path)


def features(blocks: list[tuple[frozenset[str], str, float]]) -> np.ndarray:
    """One row of INPUTS numbers per block: hashed path, hashed words, length, linked share and end sign."""
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        out[i, list(_places(path))] = 1
        out[i, -3:] = min(np.log1p(len(text)) / 6, 2), linked, text[-1] in ".!?"
    for part in spans.blocks(pa.array([text for _, text, _ in blocks], pa.string())):
        starts, ends = part.runs(spans.SPACED[part.data])
        place = (part.hashes(starts, ends, spans.LOWER_CODES) % np.uint64(WORD_PLACES)).astype(np.int64)
        owner = part.owner(starts)
        counts = np.bincount(owner * WORD_PLACES + place, minlength=len(part) * WORD_PLACES).reshape(-1, WORD_PLACES)
        out[part.first : part.first + len(part), PATH_PLACES:-3] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, mask: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, pages, HIDDEN) of one direction; padded steps leave the state as it is."""
    given = x @ weights[:INPUTS] + weights[-1]
    h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    out = np.empty((*x.shape[:2], HIDDEN), dtype=np.float32)
    for t in range(len(x)):
        z = given[t] + h @ weights[INPUTS:-1]
        i, f, o = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN :])
        m = mask[t][:, None]
        new = f * c + i * g
        if keep is not None:
            keep.append((h, c, i, f, o, g, np.tanh(new), m))
        c = np.where(m, new, c)
        h = np.where(m, o * np.tanh(new), h)
        out[t] = h
    return out


def _back(x: np.ndarray, weights: np.ndarray, keep: list, dout: np.ndarray) -> np.ndarray:
    """Gradient of the weights of one direction."""
    grad = np.zeros_like(weights)
    dh = dc = np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh, m = keep[t]
        dh = dh + dout[t]
        inner = np.where(m, dc + dh * o * (1 - tanh**2), 0)
        dz = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * tanh, 0) * o * (1 - o), inner * i * (1 - g**2)], axis=1)
        grad[:INPUTS] += x[t].T @ dz
        grad[INPUTS:-1] += h.T @ dz
        grad[-1] += dz.sum(axis=0)
        dc = np.where(m, inner * f, dc)
        dh = np.where(m, dz @ weights[INPUTS:-1].T, dh)
    return grad


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), dtype=np.float32)
    mask = np.zeros(x.shape[:2], dtype=bool)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
        mask[: len(page), i] = True
    return x, mask


def _groups(order: list[int], pages: list[np.ndarray], most: int) -> Iterator[list[int]]:
    """``order`` in runs of at most ``most`` pages that hold at most TOGETHER blocks when padded."""
    some, longest = [], 0
    for i in order:
        longest = max(longest, len(pages[i]))
        if some and (len(some) == most or longest * (len(some) + 1) > TOGETHER):
            yield some
            some, longest = [], len(pages[i])
        some.append(i)
    if some:
        yield some


def label(pages: list[np.ndarray], model: list[np.ndarray], together: int = 256) -> list[np.ndarray]:
    """Chance of each block of each page to be article text."""
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    out = [np.empty(0)] * len(pages)
    ahead, behind, last = model
    for some in _groups(order, pages, together):
        x, mask = _padded([pages[i] for i in some])
        states = np.concatenate([_run(x, mask, ahead), _run(x[::-1], mask[::-1], behind)[::-1]], axis=2)
        chance = _sigmoid(states @ last[:-1] + last[-1])[:, :, 0]
        for column, i in enumerate(some):
            out[i] = chance[: len(pages[i]), column]
    return out


def train(pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 16, rate: float = 0.01, seed: int = 3) -> list[np.ndarray]:
    """Weights of both directions and of the output, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    model = [rng.normal(0, 0.15, (INPUTS + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
    model.append(rng.normal(0, 0.15, (2 * HIDDEN + 1, 1)).astype(np.float32))
    first, second, step = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    used = [i for i in range(len(pages)) if len(pages[i])]
    for _ in range(epochs):
        rng.shuffle(used)
        for some in _groups(used, pages, batch):
            x, mask = _padded([pages[i] for i in some])
            y = np.zeros(mask.shape, dtype=np.float32)
            for column, i in enumerate(some):
                y[: len(labels[i]), column] = labels[i]
            kept: tuple[list, list] = ([], [])
            states = np.concatenate([_run(x, mask, model[0], kept[0]), _run(x[::-1], mask[::-1], model[1], kept[1])[::-1]], axis=2)
            error = np.where(mask, _sigmoid(states @ model[2][:-1] + model[2][-1])[:, :, 0] - y, 0)[:, :, None] / mask.sum()
            down = error @ model[2][:-1].T
            grads = [_back(x, model[0], kept[0], down[:, :, :HIDDEN]), _back(x[::-1], model[1], kept[1], down[::-1, :, HIDDEN:]),
                     np.concatenate([(states * error).sum(axis=(0, 1))[:, None], error.sum(axis=(0, 1))[None]])]
            step += 1
            for w, g, m, v in zip(model, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def marked(blocks: list[tuple[frozenset[str], str, float]]) -> np.ndarray:
    """Labels by a page's own markup: inside an article, if it has one, and in no part that stands apart."""
    article = any(ARTICLE & path for path, _, _ in blocks)
    return np.array([bool(ARTICLE & path or not article) and not APART & path for path, _, _ in blocks], dtype=np.float32)


def learn(pages: DataFrame, most: int = TRAINING_PAGES) -> list[np.ndarray]:
    """A labeller from at most ``most`` different pages with an article element, those of the least hashes.

    Where no page has one, all pages can be chosen, and their article is what stands in no
    menu, footer or other part that never belongs to it.
    """
    hashed = pages.where("html != ''").select("html", F.xxhash64("html").alias("hash"))
    with_article = hashed.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    for source in (with_article, hashed):
        # Only the chosen pages leave their tasks, not the candidates of every task.
        chosen = [row.hash for row in source.select("hash").distinct().orderBy("hash").limit(most).collect()]
        if chosen:
            break
    some = source.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash")
    blocks = [read_blocks(row.html) for row in some.collect()] if chosen else []
    return train([features(x) for x in blocks], [marked(x) for x in blocks])


def extract(pages: DataFrame, model: list[np.ndarray] | None = None) -> DataFrame:
    """``pages`` with the column ``text``: the article's blocks in page order, one per line.

    White space within a block is one space. A null or empty page has an empty text. Without
    a ``model``, the pages themselves teach one.
    """
    ship_package(pages.sparkSession)
    model = learn(pages) if model is None else model

    def main_text(htmls: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(htmls), 1000):
            blocks = [read_blocks(page) for page in htmls[start : start + 1000].to_pylist()]
            rows = features([block for page in blocks for block in page])
            parts = np.split(rows, np.cumsum([len(page) for page in blocks])[:-1]) if blocks else []
            out += ["\n".join(text for (_, text, _), chance in zip(page, chances) if chance > 0.5) for page, chances in zip(blocks, label(parts, model))]
        return pa.array(out, pa.string())

    return pages.withColumn("text", F.arrow_udf(main_text, "string")("html"))
