"""Text measures against a plain count, and host verdicts on made-up hosts."""

import random
import re
from collections import Counter

import pyarrow as pa

from tidecast.llm import host_rules


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": dups, "n_repeat_words": len(repeated)}


def test_metrics_match_a_plain_count(odd_texts):
    rng = random.Random(5)
    texts = odd_texts + ["".join(rng.choice("ab \n#é") for _ in range(rng.randrange(200))) for _ in range(300)]
    assert host_rules.text_metrics(pa.array(texts)).to_pylist() == [plain(x) for x in texts]
    assert host_rules.text_metrics(pa.array(texts)[7:30]).to_pylist() == [plain(x) for x in texts[7:30]]
    assert len(host_rules.text_metrics(pa.array([], pa.string()))) == 0


def test_a_bad_host_loses_its_good_documents(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), "too short"
    rows = [(i, "bad", bad, 1) for i in range(40)] + [(100, "bad", good, 1)] + [(200 + i, f"h{i % 5}", good, 1) for i in range(50)]
    rows += [(300, "small", bad, 1), (301, "small", good, 1), (302, None, good, 1), (302, None, good, 1), (None, "h1", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, rules int")
    judged = host_rules.judge(docs)
    assert judged.count() == len(rows)
    kept = sorted(row.doc_id for row in judged.where("rules.kept").collect())
    assert 100 not in kept and 301 in kept and kept.count(302) == 2 and len(kept) == 53
    assert host_rules.keep_good(docs.drop("rules")).columns == ["doc_id", "source", "text"]
    assert host_rules.judge(docs.limit(0)).count() == 0
