"""Page blocks, gradients and held-out pages. The pages are made up for the test."""

import random
import time

import numpy as np

from tidecast.llm import main_text


def page(rng, article="article"):
    words = lambda n: " ".join(rng.choice(["river", "stone", "wind &amp; rain", "<b>old</b>", "town"]) for _ in range(n))
    body = [f"<p>{words(rng.randrange(3, 60))}." for _ in range(rng.randrange(1, 8))]
    menu = "".join(f"<li><a href='/{i}'>{words(1)}</a></li>" for i in range(5))
    return (f"<html><head><title>t</title><script>if (a < b) '<p>'</script></head><body><nav><ul>{menu}</ul></nav><div class='ad'>{words(8)}</div>"
            f"<{article}><h1>{words(4)}</h1>{''.join(body)}</{article}><div class='comments'><p>{words(12)}</p></div><footer>&copy; {words(5)}</footer></body></html>")


def truth(text):
    return "\n".join(block for (path, block, _), y in zip(main_text.read_blocks(text), main_text.marked(main_text.read_blocks(text))) if y)


def test_blocks():
    found = main_text.read_blocks("<!-- <p>no</p> --><div class='Main x-y'>a <b>b\n c</b>&nbsp;&lt;d&gt;<br>e<p>f<p>g</div>h<script>i</script")
    assert [(text, "x" in path) for path, text, _ in found] == [("a b c <d> e", True), ("f", True), ("g", True), ("h", False)]
    assert main_text.read_blocks(None) == main_text.read_blocks(" <p> </p>") == []


def test_unclosed_markup_is_read_once():
    for part in ("<a x ", "<p class='", '<i "', "<!x ", "<script ", "<!-- ", "<div>", "<li><b>x", "</p "):
        started = time.monotonic()
        main_text.read_blocks("<p>start</p>" + part * (1_000_000 // len(part)))
        assert time.monotonic() - started < 10, part
    assert [x for _, x, _ in main_text.read_blocks("""<p class=a">it's<p title="a>b" id = 'c>'>d<p e""")] == ["it's", "d"]


def test_long_pages_are_padded_alone():
    pages = [np.zeros((n, 1)) for n in (1, 2, 3, main_text.TOGETHER, 5, 2 * main_text.TOGETHER)]
    assert list(main_text._groups(list(range(6)), pages, 2)) == [[0, 1], [2], [3], [4], [5]]


def test_pages_without_an_article_element(spark):
    rng = random.Random(8)
    pages = [page(rng, "div") for _ in range(150)]
    table = spark.createDataFrame([*enumerate(pages)], "page_id long, html string")
    got = [r.text for r in main_text.extract(table).orderBy("page_id").collect()]
    assert sum(a == truth(b) for a, b in zip(got, pages)) >= 145
    assert all("©" not in x for x in got)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    x, mask = main_text._padded([rng.normal(size=(n, main_text.INPUTS)) for n in (4, 2)])
    weights = rng.normal(0, 0.2, (main_text.INPUTS + main_text.HIDDEN + 1, 4 * main_text.HIDDEN))
    keep, down = [], rng.normal(size=(4, 2, main_text.HIDDEN)) * mask[:, :, None]
    main_text._run(x, mask, weights, keep)
    grad = main_text._back(x, weights, keep, down)
    for place in [(3, 5), (main_text.INPUTS + 2, 20), (-1, 40), (7, 60)]:
        moved = [weights.copy() for _ in range(2)]
        moved[0][place] += 1e-2
        moved[1][place] -= 1e-2
        up, low = ((main_text._run(x, mask, w).astype(float) * down).sum() for w in moved)
        assert abs((up - low) / 2e-2 - grad[place]) < 2e-3


def test_held_out_pages(spark):
    rng = random.Random(4)
    model = main_text.learn(spark.createDataFrame([(page(rng),) for _ in range(150)], "html string"))
    pages = [page(rng) for _ in range(60)]
    table = spark.createDataFrame([*enumerate(pages), (100, None), (101, ""), (101, "")], "page_id long, html string").selectExpr("*", "1 as text")
    got = [r.text for r in main_text.extract(table, model).orderBy("page_id").collect()]
    assert sum(a == truth(b) for a, b in zip(got, pages)) >= 58
    assert got[60:] == ["", "", ""]
    assert main_text.extract(table.limit(0)).count() == 0
