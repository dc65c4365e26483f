"""Periodic runs of words: stretches that repeat a pattern several times over.

Two places of a text form a maximal pair if the words from there on agree, but neither the words before
them nor those after the agreement do. A run with period p and length n is exactly the maximal pair of its
start and the word p further on, which agree in n - p words: no extension is needed.

Maximal pairs are found bottom-up in the tree of LCP intervals over the sorted suffixes. Every interval
lists its places in text order, each with its left-word class. Only neighbours in that order can be one
period apart, since words that lie closer would give a shorter period. So an interval that takes in another
looks up each of the smaller list's places once, and work stays near the number of repeated words.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from chronofeat.llm.frames import add_columns
from chronofeat.llm.wordhash import Words, mix, words_of

#: How often a run repeats its pattern at least, and its least length in words.
TIMES, LEAST = 4, 6
#: Words in which two places of any run agree: LEAST - 1 for period 1, more for longer ones.
SHARED = LEAST - 1

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def repeated_suffixes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``SHARED`` words recur in their text, as sorted suffixes, and each one's
    agreement with the next (0 where that is below ``SHARED``).

    Any order will do in which suffixes with a common beginning stand together, so words are compared by
    hashes. Ranks by the first windows are refined by the ranks twice as far on, until all differ.
    """
    at, codes = words.windows(SHARED)
    text = np.searchsorted(words.first, at, side="right").astype(np.uint64)
    codes = mix(codes ^ mix(text))
    order = np.argsort(codes, kind="stable")
    at, codes = at[order], codes[order]
    new = np.append(True, codes[1:] != codes[:-1])[: len(at)]
    family = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    rank = len(at) + np.arange(len(words.hashes) + 1)
    rank[at] = family
    alone = new & np.append(new[1:], True)[: len(at)]
    places, family = at[~alone], family[~alone]
    active, step = places, 1
    while len(active):
        own, further = rank[active], rank[active + step]
        order = np.lexsort((further, own))
        active, own, further = active[order], own[order], further[order]
        group = np.append(True, own[1:] != own[:-1])
        new = group | np.append(True, further[1:] != further[:-1])
        index = np.arange(len(active))
        rank[active] = own + np.maximum.accumulate(np.where(new, index, 0)) - np.maximum.accumulate(np.where(group, index, 0))
        active = active[~(new & np.append(new[1:], True))]
        step *= 2
    order = np.argsort(rank[places])
    places, family = places[order], family[order]
    shared = np.zeros(len(places), dtype=np.int64)
    together = np.flatnonzero(family[1:] == family[:-1])
    one, two = places[together], places[together + 1]
    ends = words.first[np.searchsorted(words.first, one, side="right")]
    low, high = np.full(len(one), SHARED), ends - np.maximum(one, two)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = words.runs(one, one + middle) == words.runs(two, two + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    shared[together] = low
    return places, shared


def find_runs(words: Words) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in all texts, by start, then period."""
    places, shared = repeated_suffixes(words)
    before = np.where(np.isin(places, words.first), 0, words.hashes[places - 1])  # nothing stands before a text
    left = dict(zip(places.tolist(), before.tolist(), strict=True))
    periods: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, list[int]]] = []  # intervals that go on: words in common, places so far
    for place, depth in zip(places.tolist(), shared.tolist(), strict=True):
        own = [place]
        while waiting and waiting[-1][0] >= depth:
            common, other = waiting.pop()
            few, many = (own, other) if len(own) <= len(other) else (other, own)
            for p in few:
                k = bisect_left(many, p)
                for q in many[max(k - 1, 0) : k + 1]:
                    start, period = min(p, q), abs(p - q)
                    length = common + period
                    if length >= max(LEAST, TIMES * period) and left[p] != left[q]:
                        # Multiples of the period pair the same start with the same end.
                        periods[start, length] = min(period, periods.get((start, length), period))
            for p in few:
                insort(many, p)
            own = many
        if depth:
            waiting.append((depth, own))
    return sorted((start, length, period) for (start, length), period in periods.items())


def _collapse(texts: pa.Array) -> list[pa.Array]:
    words = words_of(texts)
    runs = np.array(find_runs(words), dtype=np.int64).reshape(-1, 3)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
    begins = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs[:, 0] -= words.first[owner]
    made = []
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        parts = text.split()  # at ASCII white space, as everywhere here
        if begins[i] < begins[i + 1]:
            parts = [parts[k] for k in np.flatnonzero(kept[words.first[i] : words.first[i + 1]])]
        made.append(b" ".join(parts).decode())
    values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=RUN.names)
    return [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), values), pa.array(made, pa.string())]


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``runs``, an array of (start, length, period), and ``collapsed_text``.

    A run is a stretch of words that repeats its shortest pattern at least four times, has six words or
    more, and cannot be extended. Starts count the text's words from 0. Of every run the first pattern
    stays; words are joined by one blank. Null and empty texts have no runs and an empty collapsed text.
    Each repeated row is handled on its own, and columns of the input with these names are replaced.
    """
    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed_text", StringType())]
    return add_columns(docs, text_col, fields, _collapse)


def run_report(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its most repetitive one, and hashes of all runs and the collapsed text.

    The most repetitive run has the greatest length for its period; the first such run counts.
    """
    found = collapse_runs(docs.select(key_col, text_col), text_col)

    def better(best: Column, run: Column) -> Column:
        # Runs come by start and then period, so a later one must be strictly better.
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    def line(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run.start, run.length, run.period)

    best = F.aggregate("runs", F.lit(None).cast(RUN), better)
    return found.withColumn("best", best).select(
        key_col,
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
