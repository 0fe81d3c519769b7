"""The cheapest repair against a search through all edits."""

import hashlib
import itertools
import random
import re

import pytest

from tidecast.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def plain(turns):
    """(cost, audit, result) by trying every edit of every turn, with up to two insertions in each gap."""
    found = repair.faults(turns)
    best = None
    inserts = [()] + [(role,) for role in ("user", "assistant")] + [("user", "assistant"), ("assistant", "user")]
    options = []
    for (role, text), fault in zip(turns, found):
        extra = 5 if fault == "truncated" else 0
        one = [("D", 2, None)]
        if fault not in ("blank", "duplicate"):
            one += [("K", extra, (role, text))] + [("R", 1 + extra, (new, text)) for new in ("user", "assistant")]
        options.append(one)
    for chosen in itertools.product(*options):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            letters, cost, lines = "", 0, []
            for i, gap in enumerate(gaps):
                letters += "I" * len(gap)
                cost += 5 * len(gap)
                lines += [(role, "") for role in gap]
                if i < len(turns):
                    letters += chosen[i][0]
                    cost += chosen[i][1]
                    lines += [chosen[i][2]] if chosen[i][2] else []
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in lines)):
                this = (cost, letters, "\n".join(f"{role}:{text}" for role, text in lines))
                best = this if best is None else min(best, this)
    return best


def test_cheapest_repairs_of_short_conversations():
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool", " ", ""]
    texts = ["Made up for the test.", "cut off", "", " \n", "Yes!", "é?\t"]
    for n in (0, 1, 2, 3):
        for _ in range(25):
            turns = [(rng.choice(roles[:3] * 3 + roles), rng.choice(texts)) for _ in range(n)]
            assert repair.repair(turns)[:3] == plain(turns)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000])
def test_long_runs_cost_what_single_turns_do(n):
    turns = [("u", "")] * n + [("a", "truncated")] * n + [("u", ""), ("a", "")]
    cost, edits = repair.cheapest_edits(turns)
    price = {"K": 0, "R": 1, "D": 2, "I": 5}
    kept = [t for t, (letter, _) in zip(turns, [e for e in edits if e[0] != "I"]) if letter in "KR"]
    assert cost == sum(price[letter] for letter, _ in edits) + 5 * sum(t[1] == "truncated" for t in kept)
    assert edits[-1][1] == repair.ASSISTANT
    # Half of a run's turns get another role. The rest of an odd run, and all cut-off turns, are deleted.
    assert cost == n // 2 + 2 * (n % 2) + 2 * n


def test_table(spark):
    fine = [("system", "Made up."), ("user", "Why?"), ("assistant", "So.")]
    rows = [(1, i, *turn) for i, turn in enumerate(fine)]
    rows += [(2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "So.")]
    rows += [(3, None, None, None), (None, 7, "user", "Why?"), (None, 9, "assistant", "So."), (4, 1, "user", "word " * 20_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("present", repair.F.lit(1))
    ids = spark.createDataFrame([(1,), (8,), (8,)], "conv_id long")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(table.repartition(3), ids).collect()}
    pair = digest("user:Why?\nassistant:So.")
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Made up.\nuser:Why?\nassistant:So.")),
        2: (4, 0, 1, 0, 1, 2, "KDK", pair), 3: (0, 1, 0, 0, 0, 2, "D", digest("")), None: (1, 0, 0, 0, 0, 0, "KK", pair),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")), 8: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert repair.repair_conversations(table.limit(0)).collect() == []
