"""Secret spans against a plain search, and the models on held-out strings. All credentials are made up."""

import random
import re
import string

from pyspark.sql import functions as F

from tidecast.llm import secret_scan


def plain(text):
    text, out = text or "", []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        out += [(m.start(), 0, "assign", m.end())] if len(m[1]) >= 8 else []
    for place, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        out += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(s, k, e) for s, _, k, e in sorted(out)]


def test_known_forms_and_redaction(spark, odd_texts):
    rng = random.Random(8)
    parts = ["Token=", "api_key: '", "AKIA", "0123456789abcdef", "ABCDEF12", "é😀 ", "secret", ":", " ", "=", "short", "longvalue.1", "\n", "password = \""]
    texts = odd_texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as secrets")
    got = {r.doc_id: [tuple(x) for x in r.secrets if x.kind != "random"] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {i: plain(x) for i, x in enumerate(texts)}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs.drop("secrets")).collect()}
    assert all(clean[i] == x for i, x in enumerate(odd_texts))
    assert not any(re.search("AKIA[A-Z0-9]{12}|[0-9a-f]{32}", x or "") for x in clean.values())
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(9)
    syllables = ["get", "set", "user", "name", "count", "table", "row", "value", "index", "file", "open", "read"]
    ordinary = lambda: "_".join(rng.choice(syllables) for _ in range(6))
    secret = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(28))
    samples = spark.createDataFrame([(secret(), True) for _ in range(400)] + [(ordinary(), False) for _ in range(400)] + [(None, True)], "sample string, random boolean")
    texts = [(i, f"call {secret() if i % 2 else ordinary()} now") for i in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), secret_scan.train(samples))
    right = found.where((F.size("secrets") == 1) == (F.col("doc_id") % 2 == 1)).count()
    assert right >= 196


def test_training_reads_the_samples_once(spark):
    samples = spark.createDataFrame([("Xk29vQz81LmPq07s", True), ("get_user_name_row", False)], "sample string, random boolean")
    leaves = secret_scan.train(samples)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert leaves.size() == 2  # the samples, and the table of all pairs


def test_text_with_thousands_of_secrets(spark):
    text = "é " + " ".join(f"{i:032x}" for i in range(5000))
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [tuple(x) for x in found] == plain(text)
