"""Secrets in texts: known forms by pattern, unknown ones by how random their letters are.

Two character Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples. A run of letters, digits and token signs is a secret when
the first model explains it much better than the second. Everything runs as SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pattern of each known form, and the group and length that a match must reach.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Runs that the models judge. One without a letter is a number, not a secret.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
WORD_RUN = r"[A-Za-z_]{16,}"
SIGNS = 66
#: Pairs seen so often, or less, lean on how frequent the second character is by itself.
BACKOFF = 5.0
#: Least log-likelihood ratio, in nats, of a secret.
MIN_RATIO = 12.0
REDACTED = "[secret]"
SPAN = "array<struct<start:int,kind:string,end:int>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and the lambdas in it read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points, end exclusive.

    Splitting at the pattern gives the texts between matches, and so every match's place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), held.alias("held"))
    span = lambda s, x: F.struct((s["at"] + F.length(x["gap"])).alias("start"), F.lit(kind).alias("kind"),
                                 (s["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"))
    # What follows the last match has no hit.
    step = lambda s, x: F.struct(
        (s["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
        F.when(F.length(x["held"]) >= least, F.concat(s["spans"], F.array(span(s, x)))).otherwise(s["spans"]).alias("spans"))
    kept = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast(SPAN))


def _pairs(letters: Column) -> Column:
    """Each character of ``letters`` and the next one, as 128 times the first's code and the second's; one pair at least."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(letters) - 1, F.lit(1))),
                       lambda i: F.ascii(F.get(letters, i - 1)) * 128 + F.ascii(F.get(letters, i)))


def train(samples: DataFrame) -> DataFrame:
    """One row ``ratios`` from labelled ``samples`` (sample, random): log-likelihood ratio of each pair of characters.

    The ratio of b after a is at place 128 * a + b. Null samples, and characters beyond
    ASCII, teach nothing; with no samples all ratios are 0.
    """
    pairs = samples.select("random", F.explode(bind(F.split("sample", ""), _pairs)).alias("pair"))
    counts = pairs.where("pair between 0 and 16383").groupBy("pair").agg(
        F.sum(F.col("random").cast("long")).alias("r"), F.sum((~F.col("random")).cast("long")).alias("o"))
    every = counts.sparkSession.range(128 * 128).select(
        F.col("id").alias("pair"), F.expr("id div 128").alias("first"), F.expr("id % 128").alias("second"))
    # Sums over the table of all pairs, whose size is fixed, so that the samples are read once.
    total = lambda label, *keys: F.sum(label).over(Window.partitionBy(*keys))
    known = every.join(counts, "pair", "left").select("*", *[
        total(label, *keys).alias(f"{name}_{label}") for label in "ro" for name, keys in (("first", ["first"]), ("second", ["second"]), ("all", []))])
    none = lambda name: F.coalesce(F.col(name), F.lit(0))

    def chance(label: str) -> Column:
        alone = (none(f"second_{label}") + 0.5) / (none(f"all_{label}") + 0.5 * SIGNS)
        return (none(label) + BACKOFF * alone) / (none(f"first_{label}") + BACKOFF)

    rows = known.select("pair", (F.log(chance("r")) - F.log(chance("o"))).alias("ratio"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))), lambda x: x["ratio"]).alias("ratios"))


def labelled_runs(docs: DataFrame) -> DataFrame:
    """Samples from texts: values of known secrets are random, long runs of letters alone are ordinary."""
    value = lambda name: F.regexp_extract_all("text", F.lit(FORMS[name][0]), F.lit(FORMS[name][1]))
    secret = F.filter(F.concat(value("assign"), value("access"), value("hex")), lambda x: F.length(x) >= 16)
    label = lambda runs, random: F.transform(runs, lambda x: F.struct(x.alias("sample"), F.lit(random).alias("random")))
    return docs.select(F.inline(F.concat(label(secret, True), label(F.regexp_extract_all("text", F.lit(WORD_RUN), F.lit(0)), False))))


def find_secrets(docs: DataFrame, model: DataFrame | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with ``secrets``: (start, kind, end) of each secret in ``text``, by start and then kind.

    ``model`` comes from ``train``; without one, the texts' own known secrets and long words
    teach it. Runs that the models add have the kind ``random`` and never overlap a known
    form. A null or empty text has no secrets. An input column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    model = train(labelled_runs(docs.select("text"))) if model is None else model
    known = F.concat(*[matches(text, kind, *form) for kind, form in FORMS.items()])
    # Subqueries may not stand in lambdas, so the ratios are a column first.
    taught = docs.withColumn("secrets", model.scalar())
    seen = F.struct(known.alias("known"), matches(text, "random", RUN).alias("runs"))

    def random(seen: Column, run: Column) -> Column:
        ratio = lambda letters: F.aggregate(_pairs(letters), F.lit(0.0), lambda s, pair: s + F.coalesce(F.get(F.col("secrets"), pair), F.lit(0.0)))
        free = ~F.exists(seen["known"], lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        letters = F.substring(F.col("text"), run["start"] + 1, run["end"] - run["start"])
        return free & letters.rlike("[A-Za-z]") & (bind(F.split(letters, ""), ratio) >= min_ratio)

    order = F.create_map(*[F.lit(x) for pair in zip([*FORMS, "random"], range(9)) for x in pair])
    key = lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("place"), x["kind"].alias("kind"), x["end"].alias("end"))
    spans = lambda seen: F.concat(seen["known"], F.filter(seen["runs"], lambda run: random(seen, run)))
    ordered = F.array_sort(F.transform(bind(seen, spans), key))
    return taught.withColumn("secrets", F.transform(ordered, lambda x: x.dropFields("place")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by REDACTED; rows and columns stay."""
    found = find_secrets(docs)
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda s, x: F.when(x["start"] < s["at"], F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out"))).otherwise(
        F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(REDACTED)).alias("out")))
    clean = F.aggregate("secrets", first, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).select(
        *[F.col(f"`{name}`") for name in docs.columns if name != "secrets"])
