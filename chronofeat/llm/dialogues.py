"""Repair the turn order of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then user and assistant in turn, ending
with the assistant. Every turn is kept, given another role or deleted, and empty turns may be inserted.
The possible edits form a lattice: a node is the number of turns read and the role put out last. Dijkstra's
search runs over it from both ends at once. It goes on until no path can be as cheap as the best one, so
that every cheapest path crosses the meeting line, and takes the crossing whose audit (the edits' initials)
comes first in ASCII order.

Long conversations are searched in blocks, once for each role they may follow and end with, and the blocks
are then joined. So the work stays in proportion to the turns, and one conversation may lie in many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chronofeat.llm.frames import durable, map_arrow

#: What was put out last; also the role of a turn, where NONE stands for all other roles.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: The role that must follow each one. At the start a system turn may stand instead.
NEXT = (USER, USER, ASSISTANT, USER)
#: Costs of giving another role, deleting, inserting, and leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Faults of a turn, as they stand in its code: role + 4 * fault.
SOUND, CUT_SHORT, DOOMED = range(3)
#: What it takes to end well after each role: (role, cost, audit).
CLOSE = ((NONE, 0, ""), (ASSISTANT, 0, ""), (USER, INSERT, "I"), (SYSTEM, 2 * INSERT, "II"))
#: Turns that are searched at a time.
BLOCK = 64
WHITE = " \t\n\x0b\x0c\r"


def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """(role before, role after, cost, initial) of all that can be done with a turn."""
    fault, role = divmod(code, 4)
    moves = [(q, q, DELETE, "D") for q in range(4)]
    if fault != DOOMED:
        more = TRUNCATED if fault == CUT_SHORT else 0
        moves += [(q, role, more, "K") for q in range(4) if role and role in (NEXT[q], SYSTEM if q == NONE else 0)]
        moves += [(q, NEXT[q], more + REROLE, "R") for q in range(4)]
    return moves


MOVES = [_moves(code) for code in range(12)]


@lru_cache(maxsize=100_000)
def cheapest(turns: bytes, start: int, ends: tuple[tuple[int, int, str], ...]) -> tuple[int, str] | None:
    """Cost and audit of the best edits that lead from one role to one of the ends, or None.

    Insertions stand before a turn; those after the last one belong to ``ends``.
    """
    n = len(turns)
    # Labels are final once their node leaves the heap: edits without cost only lead on to the next turn,
    # and among equal costs the nodes with fewer turns done come first.
    labels = ({(0, start): (0, "")}, {(n, q): (cost, audit) for q, cost, audit in ends})
    heaps = ([(0, 0, start)], sorted((cost, 0, q) for q, cost, _ in ends))
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0] < heaps[0][0]
        own, other = labels[back], labels[not back]
        cost, done, q = heapq.heappop(heaps[back])
        at = n - done if back else done
        known, audit = own[at, q]
        if cost > known:
            continue
        if back:
            steps = [(at - 1, a, c, letter + audit) for a, b, c, letter in MOVES[turns[at - 1]] if b == q] if at else []
            steps += [(at, p, INSERT, "I" + audit) for p in range(4) if NEXT[p] == q and at < n]
        else:
            steps = [(at + 1, b, c, audit + letter) for a, b, c, letter in MOVES[turns[at]] if a == q] if at < n else []
            steps += [(at, NEXT[q], INSERT, audit + "I")] if at < n else []
        for to, p, more, text in steps:
            label, old = (cost + more, text), own.get((to, p))
            if old is None or label < old:
                own[to, p] = label
                if old is None or label[0] < old[0]:
                    heapq.heappush(heaps[back], (label[0], n - to if back else to, p))
                    if (to, p) in other:
                        best = min(best, label[0] + other[to, p][0])
    crossings = [(node, label) for node, label in labels[0].items() if node in labels[1]]
    audits = [one + labels[1][node][1] for node, (cost, one) in crossings if cost + labels[1][node][0] == best]
    return (best, min(audits)) if audits else None


def block_table(turns: bytes) -> dict[tuple[int, int], tuple[int, str]]:
    """The best edits of a run of turns for every role before it and after it."""
    parts = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    pairs = [(a, b) for a in range(4) for b in range(4)]
    if len(parts) == 1:
        found = {(a, b): cheapest(turns, a, ((b, 0, ""),)) for a, b in pairs}
    else:
        tables = [block_table(part) for part in parts]
        found = {(a, b): join_blocks(tables, a, ((b, 0, ""),)) for a, b in pairs}
    return {pair: edits for pair, edits in found.items() if edits}


def join_blocks(tables: list[dict], start: int, ends: tuple[tuple[int, int, str], ...]) -> tuple[int, str] | None:
    """Cost and audit of the best edits over consecutive runs of turns.

    Audits of one run never begin with one another, since each has one edit for every turn and ends with
    one. So the first run's least audit is part of the least one, and so on.
    """
    left = [{q: cost for q, cost, _ in ends}]
    for table in reversed(tables):
        options: dict[int, int] = {}
        for (a, b), (cost, _) in table.items():
            if b in left[-1]:
                options[a] = min(options.get(a, 1 << 60), cost + left[-1][b])
        left.append(options)
    left.reverse()
    if start not in left[0]:
        return None
    q, audit = start, []
    for table, here, after in zip(tables, left, left[1:], strict=False):
        ways = [(text, b) for (a, b), (cost, text) in table.items() if a == q and b in after and cost + after[b] == here[q]]
        text, q = min(ways)
        audit.append(text)
    return left[0][start], "".join(audit) + next(text for p, _, text in ends if p == q)


def _turn_key() -> Column:
    return F.md5(F.concat_ws("\x00", "role", "text").cast("binary"))


def _plain(turns: DataFrame, key_col: str) -> DataFrame:
    known = turns.where(F.col(key_col).isNotNull())
    texts = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return known.select(F.col(key_col).alias("conversation"), F.col("turn").cast("long").alias("turn"), *texts)


_COUNTS = ("blank", "duplicate", "truncated", "illegal")


class _Run:
    """What is known of one conversation's consecutive turns, without their texts."""

    def __init__(self, key: pa.Scalar) -> None:
        self.key, self.codes, self.faults = key, bytearray(), np.zeros(4, dtype=np.int64)
        self.first = self.last = None
        self.distinct = self.illegal = 0

    def add(self, codes: np.ndarray, faults: np.ndarray, turns: np.ndarray) -> None:
        """Turn numbers come without nulls, which sort first."""
        roles = np.concatenate([np.frombuffer(bytes(self.codes[-1:]), np.uint8), codes]) % 4
        legal = np.isin(roles[:-1] * 4 + roles[1:], (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
        self.illegal += int((~legal).sum())
        self.codes += codes.tobytes()
        self.faults += np.bincount(faults, minlength=4)
        if len(turns):
            self.distinct += 1 + int(np.count_nonzero(turns[1:] != turns[:-1])) - (self.last == turns[0])
            self.first = int(turns[0]) if self.first is None else self.first
            self.last = int(turns[-1])

    def row(self, cut: bool, place: int) -> tuple:
        counts = [*map(int, self.faults[1:]), self.illegal]
        if cut:  # the rest may lie in another partition
            table = [[a, b, cost, audit] for (a, b), (cost, audit) in block_table(bytes(self.codes)).items()]
            more = [place, self.first, self.last, self.distinct, self.codes[0] % 4, self.codes[-1] % 4, table]
            return (0, *counts, 0, "", json.dumps(more))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        if len(self.codes) <= BLOCK:
            return (gaps, *counts, *cheapest(bytes(self.codes), NONE, CLOSE), None)
        return (gaps, *counts, *join_blocks([block_table(bytes(self.codes))], NONE, CLOSE), None)


def _join_runs(parts: list[dict]) -> dict:
    """One result from the runs of a conversation that lies in several partitions."""
    runs = sorted((json.loads(p["part"]) for p in parts), key=lambda run: run[0])
    out = {c: sum(p[c] for p in parts) for c in _COUNTS}
    pairs = [(one[5], two[4]) for one, two in zip(runs, runs[1:], strict=False)]
    out["illegal"] += sum(pair not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in pairs)
    timed = [run for run in runs if run[3]]
    distinct = sum(run[3] for run in timed) - sum(a[2] == b[1] for a, b in zip(timed, timed[1:], strict=False))
    out["gaps"] = timed[-1][2] - timed[0][1] + 1 - distinct if timed else 0
    tables = [{(a, b): (cost, audit) for a, b, cost, audit in run[6]} for run in runs]
    out["cost"], out["audit"] = join_blocks(tables, NONE, CLOSE)
    return out


def find_repairs(turns: DataFrame, key_col: str = "conv_id") -> DataFrame:
    """(key, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation in ``turns``.

    ``turns`` has a key and the columns turn, role and text; others are ignored, as are rows without a key.
    Turns stand in the order of their numbers (nulls first), equal numbers by role and content. A null role
    or text counts as one space. Each turn's first fault counts: blank, duplicate (role and text stood
    earlier) or truncated (its last character is no ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has K (keep), R (other role),
    D (delete) or I (insert) for each edit, in order.
    """
    text = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    copies = Window.partitionBy("conversation", "key").orderBy(F.col("turn").asc_nulls_first())
    small = (
        _plain(turns, key_col)
        .select("conversation", "turn", "role", _turn_key().alias("key"), role.alias("code"), text.alias("text"))
        .select("conversation", "turn", "role", "key", "code", (F.col("text") == "").alias("blank"), F.right("text", F.lit(1)).isin(*".!?").alias("ends"))
        .withColumn("copy", F.row_number().over(copies))
    )
    fault = F.when(F.col("blank"), 1).when(F.col("copy") > 1, 2).when(~F.col("ends"), 3).otherwise(0)
    code = F.col("code") + 4 * F.when(fault == 0, SOUND).when(fault == 3, CUT_SHORT).otherwise(DOOMED)
    order = ("conversation", F.col("turn").asc_nulls_first(), "role", "key", "copy")
    ordered = small.orderBy(*order).select("conversation", "turn", code.cast("byte").alias("code"), fault.cast("byte").alias("fault"))
    key = StructField("conversation", ordered.schema["conversation"].dataType)
    counts = [StructField(c, LongType()) for c in ("gaps", *_COUNTS, "cost")]
    schema = StructType([key, *counts, StructField("audit", StringType()), StructField("part", StringType())])
    arrow = [pa.int64()] * len(counts) + [pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place, open_run, rows, first = TaskContext.get().partitionId(), None, [], True

        def made() -> pa.RecordBatch:
            keys = pa.array([key.as_py() for key, _ in rows], key_type)
            columns = zip(*(row for _, row in rows), strict=True)
            return pa.RecordBatch.from_arrays([keys, *map(pa.array, columns, arrow)], names=schema.names)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, turns = batch.column(0), batch.column(1)
            key_type = keys.type
            codes, faults = (batch.column(i).to_numpy().astype(np.uint8) for i in (2, 3))
            changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
            for a, b in zip([0, *changes], [*changes, len(codes)], strict=True):
                if open_run is None or open_run.key != keys[int(a)]:
                    if open_run is not None:
                        rows.append((open_run.key, open_run.row(first, place)))
                        first = False
                    open_run = _Run(keys[int(a)])
                open_run.add(codes[a:b], faults[a:b], turns[int(a) : int(b)].drop_null().to_numpy())
            if len(rows) > 10_000:
                yield made()
                rows = []
        if open_run is not None:
            rows.append((open_run.key, open_run.row(True, place)))
            yield made()

    found = durable(map_arrow(ordered, run, schema))
    whole = StructType(schema.fields[:-1])

    def join(group: pa.Table) -> pa.Table:
        parts = group.to_pylist()
        out = {"conversation": parts[0]["conversation"], **_join_runs(parts)}
        return pa.Table.from_arrays([pa.array([out[f.name]], group.schema.field(f.name).type) for f in whole.fields], names=whole.names)

    joined = found.where("part IS NOT NULL").groupBy("conversation").applyInArrow(join, whole)
    return found.where("part IS NULL").drop("part").union(joined).withColumnRenamed("conversation", key_col)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, role, text) of all turns after their edits, and (conversation, None, None) at its end.

    ``rows`` has an audit before each conversation's turns: (conversation, audit, role, text).
    """
    conversation, audit, at, last = None, "", 0, NONE

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at : at + 1] == "I":
            at, last = at + 1, NEXT[last]
            yield conversation, ROLES[last], ""

    for key, edits, role, text in rows:
        if edits is not None:
            if conversation is not None:
                yield from inserted()
                yield conversation, None, None
            conversation, audit, at, last = key, edits, 0, NONE
            continue
        yield from inserted()
        edit, at = audit[at], at + 1
        if edit == "K":
            last = "sua".index(role[0]) + 1
            yield conversation, role, text
        elif edit == "R":
            last = NEXT[last]
            yield conversation, ROLES[last], text
    if conversation is not None:
        yield from inserted()
        yield conversation, None, None


def _with_edits(turns: DataFrame, repairs: DataFrame, key_col: str) -> DataFrame:
    """Each conversation's audit and then its turns, in order, in one partition."""
    edits = repairs.select(F.col(key_col).alias("conversation"), F.lit(None).cast("long").alias("turn"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit("").alias("key"))
    rows = _plain(turns, key_col).select("conversation", "turn", F.lit(None).cast("string").alias("audit"), "role", "text", _turn_key().alias("key"))
    order = ("conversation", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "key")
    return edits.union(rows).repartition("conversation").sortWithinPartitions(*order).select("conversation", "audit", "role", "text")


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repaired_turns(turns: DataFrame, repairs: DataFrame, key_col: str = "conv_id") -> DataFrame:
    """(key, turn, role, text) after the edits of :func:`find_repairs`, turns numbered from 0."""
    ready = _with_edits(turns, repairs, key_col)
    schema = StructType([ready.schema["conversation"], StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size, number = [], 0, 0
        for key, role, text in _edited(_stream(batches)):
            if role is None:
                number = 0
                continue
            made.append((key, number, role, text))
            number, size = number + 1, size + len(text)
            if len(made) >= 10_000 or size > 1 << 24:
                yield _batch(made, schema)
                made, size = [], 0
        if made:
            yield _batch(made, schema)

    return map_arrow(ready, run, schema).withColumnRenamed("conversation", key_col)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    types = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=types)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, key_col: str = "conv_id") -> DataFrame:
    """:func:`find_repairs` with the SHA-256 of the repaired conversation (``role:text``, newline-joined).

    ``conversations`` may name more keys; those without turns have no faults and an empty audit. A hash is
    made turn by turn, so a long conversation never has to fit in memory.
    """
    repairs = durable(find_repairs(turns, key_col))
    ready = _with_edits(turns, repairs, key_col)
    schema = StructType([ready.schema["conversation"], StructField("repaired_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, digest, between = [], hashlib.sha256(), b""
        for key, role, text in _edited(_stream(batches)):
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            made.append((key, digest.hexdigest()))
            digest, between = hashlib.sha256(), b""
            if len(made) >= 10_000:
                yield _batch(made, schema)
                made = []
        if made:
            yield _batch(made, schema)

    out = repairs.join(map_arrow(ready, run, schema).withColumnRenamed("conversation", key_col), key_col)
    if conversations is None:
        return out
    counts = ("gaps", *_COUNTS, "cost")
    nothing = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conversations.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    return every.join(out, key_col, "left").fillna(nothing).select(key_col, *counts, "audit", "repaired_sha256")
