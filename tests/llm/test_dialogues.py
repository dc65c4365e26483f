"""Repairs of conversations against plain Python. All turns are made up, their faults on purpose."""

import hashlib
import random
import re
from functools import cache

from chronofeat.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def best_edits(rows):
    """(cost, audit, repaired turns) by trying all edits of every turn. Rows are (role, text, fault)."""

    @cache
    def rest(i, last, inserted=0):
        need = "assistant" if last == "u" else "user"
        ways = [(0, "", ())] if i == len(rows) and last in "-a" else []

        def way(edit, cost, turn, after):
            more, audit, out = after
            ways.append((cost + more, edit + audit, (*turn, *out)))

        if i < len(rows):
            role, text, fault = rows[i]
            way("D", 2, (), rest(i + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                if role[:1] == need[0] or (last == "-" and role[:1] == "s"):
                    way("K", more, [(role, text)], rest(i + 1, role[0]))
                way("R", more + 1, [(need, text)], rest(i + 1, need[0]))
        if inserted < 2:
            way("I", 5, [(need, "")], rest(i, need[0], inserted + 1))
        return min(ways, default=(10**9, "", ()))

    return rest(0, "-")


def expected(turns):
    rows, seen = [], set()
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    for _, role, text in turns:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, out = best_edits(rows)
    faults = [f for _, _, f in rows]
    roles = [r[:1] for r, _, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), list(out)


def conversation(rng, n):
    texts = ["Yes.", "No!", "Why?", "well", "", " \t", None, "Sure. ", "ok\n"]
    roles = ["user", "assistant", "system", "tool", None, ""]
    weights = [8, 8, 2, 1, 1, 1]
    # One role for each turn number, so that equal numbers have one order.
    return [(None if rng.random() < 0.05 else t, rng.choices(roles, weights)[0], f"{t}. " + rng.choice("ab") + "." if rng.random() < 0.5 else rng.choice(texts)) for t in sorted(rng.sample(range(2 * n), n))]


def test_repairs_equal_all_edits(spark):
    rng = random.Random(1)
    made = {i: conversation(rng, rng.randint(1, 9)) for i in range(300)}
    made[300], made[301] = conversation(rng, 150), [(t, "user", "Again.") for t in range(70)]
    for turns in made.values():  # nulls have one order too
        nulls = [k for k, t in enumerate(turns) if t[0] is None]
        for k in nulls[1:]:
            turns[k] = (1000 + k, *turns[k][1:])
    rows = [(i, *t, "x") for i, turns in made.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 0, "user", "Hi.", "x")], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in [*made, *made, 999]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in dialogues.repair_report(df, ids).collect()}
    want = {i: expected(turns) for i, turns in made.items()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert {i: g for i, g in got.items() if g != want[i][0]} == {} and len(got) == len(made)
    repaired = dialogues.repaired_turns(df, dialogues.find_repairs(df)).orderBy("conv_id", "turn").collect()
    lines = {i: [(r.role, r.text) for r in repaired if r.conv_id == i] for i in made}
    assert lines == {i: out for i, (_, out) in want.items()}


def test_conversations_over_many_partitions(spark):
    rng = random.Random(2)
    turns = [(t, rng.choice(["user", "assistant"]), f"{t}." if rng.random() < 0.9 else f"{t}") for t in range(0, 900, 1)]
    df = spark.createDataFrame([(7, *t, "x") for t in turns], SCHEMA)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = dialogues.repair_report(df).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r[1:]) for r in got] == [expected(turns)[0]]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dialogues.repair_report(empty).count() == 0
    assert dialogues.repaired_turns(empty, dialogues.find_repairs(empty)).count() == 0
