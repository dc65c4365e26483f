"""Runs of words against all periods of all stretches. All texts are made up."""

import hashlib
import random
from fractions import Fraction

from chronofeat.llm import periods


def all_runs(words):
    """Every stretch with a shortest period that cannot be extended, by comparing words one period apart."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                length = i - start
                if length >= max(6, 4 * p):
                    found.setdefault((start, length), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def texts():
    rng = random.Random(5)
    made = [None, "", " \t", "one", "la " * 5, "la " * 6, "la la " * 50, "a b " * 3 + "a b", "x " * 40 + "y " + "x " * 40]
    made += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 120))) for _ in range(150)]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            pattern = [rng.choice("abcde") for _ in range(rng.randint(1, 12))]
            parts += [rng.choice("abcde") for _ in range(rng.randint(0, 9))] + (pattern * 9)[: rng.randint(1, 9 * len(pattern))]
        made.append("\n ".join(parts))
    long = [f"w{rng.randint(0, 999)}" for _ in range(3000)]
    made.append(" ".join(long[:900] + long * 5))
    return made


def test_runs_equal_all_stretches(spark):
    made = texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(made)], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed_text) for r in periods.collapse_runs(df).collect()}
    report = {r.doc_id: r for r in periods.run_report(df).collect()}
    for i, text in enumerate(made):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i] == (runs, collapsed), text
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        exponent = best[1] and 1000 * best[1] // best[2]
        hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, collapsed)]
        assert tuple(report[i]) == (i, len(runs), *best, exponent, *hashes)


def test_no_documents(spark):
    assert periods.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
