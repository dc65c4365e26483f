"""Removal of long passages that occur more than once anywhere in the corpus.

Hashing every window of a corpus and matching them all would move several times its size. A difference
cover avoids that: short anchors are hashed only where a word's position, modulo a period, is in the
cover. Any two equal passages, wherever they stand, have an anchor at the same place in both. Only the
long windows around anchors that occur twice are then hashed and compared.

Texts are dealt into small chunks once. A chunk sends each of its distinct hashes to the bucket of that
hash, and gets those back that other chunks sent too (or it had twice itself), so a passage that a third
of all documents share costs no task more than one entry for each chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from chronofeat.llm.frames import package_for_workers
from chronofeat.llm.wordhash import Words, text_bytes, words_of

PERIOD = 21
#: Every difference modulo the period is one between two members of the cover.
COVER = (0, 1, 6, 8, 18)
#: Bytes of text in a chunk, and about how many bytes of text feed one bucket of hashes.
CHUNK_BYTES, BUCKET_BYTES = 2 << 20, 12 << 20
_SENT = StructType([StructField("bucket", IntegerType()), StructField("chunk", IntegerType()), StructField("once", BinaryType()), StructField("twice", BinaryType())])
_BACK = StructType([StructField("chunk", IntegerType()), StructField("hashes", BinaryType())])


def _position(words: Words, at: np.ndarray) -> np.ndarray:
    """Places of words in their own text."""
    return at - np.repeat(words.first[:-1], np.diff(words.first))[at]


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = words.windows(width - PERIOD + 1)
    chosen = np.isin(_position(words, at) % PERIOD, COVER)
    return at[chosen], hashes[chosen]


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _received(table: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(table["hashes"].to_pylist()), dtype=np.uint64))


def _send(chunk: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """A chunk's distinct hashes by bucket, those it has once apart from those it has more often."""
    values, counts = np.unique(hashes, return_counts=True)
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    parts = []
    for many in (False, True):
        chosen = (counts > 1) == many
        order = np.argsort(bucket[chosen], kind="stable")
        ends = np.cumsum(np.bincount(bucket[chosen], minlength=buckets)) * 8
        raw = values[chosen][order].tobytes()
        parts.append([raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)])
    used = [i for i in range(buckets) if parts[0][i] or parts[1][i]]
    columns = [used, [chunk] * len(used), [parts[0][i] for i in used], [parts[1][i] for i in used]]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=_SENT.names)


def _repeated(sent: DataFrame) -> DataFrame:
    """For each chunk, those of its hashes that occur twice or more anywhere."""

    def match(table: pa.Table) -> pa.Table:
        once = [np.frombuffer(x, dtype=np.uint64) for x in table["once"].to_pylist()]
        twice = [np.frombuffer(x, dtype=np.uint64) for x in table["twice"].to_pylist()]
        values = np.sort(np.concatenate([*once, *twice, *twice]))
        known = np.unique(values[1:][values[1:] == values[:-1]])
        back = [np.concatenate([a[_among(a, known)], b]).tobytes() for a, b in zip(once, twice, strict=True)]
        rows = [i for i, x in enumerate(back) if x]
        return pa.Table.from_arrays([table["chunk"].take(pa.array(rows, pa.int64())).combine_chunks(), pa.array([back[i] for i in rows], pa.binary())], names=_BACK.names)

    return sent.groupBy("bucket").applyInArrow(match, _BACK)


def _without(texts: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after each of them."""
    raw, offsets = text_bytes(texts)
    last = offsets[np.searchsorted(words.first, np.flatnonzero(removed), side="right")]
    starts = words.starts[removed]
    nexts = np.append(words.starts, len(raw))[np.flatnonzero(removed) + 1]
    change = np.zeros(len(raw) + 1, dtype=np.int8)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(nexts, last), -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    ends = np.append(0, np.cumsum(kept))[offsets].astype(np.int64)
    out = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.tobytes()), pa.py_buffer(raw[kept].tobytes()))
    return out.cast(pa.string())


def remove_repeats(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``clean_text``.

    A word goes if a window of ``width`` words over it also starts anywhere else, in another document or
    the same one. All copies of a passage go, and windows are judged on the input. The white space after
    a removed word goes with it. Null and empty texts have no words and stay as they are. Repeated rows
    count as copies of each other. Columns of the input with these names are replaced.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    package_for_workers(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks, buckets = 1 + total // CHUNK_BYTES, 1 + total // BUCKET_BYTES
    new = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("clean_text", StringType())]
    kept = [f for f in docs.schema.fields if f.name.lower() not in {n.name for n in new}]
    chunk = F.pmod(F.xxhash64(key_col, F.crc32(F.col(text_col).cast("binary"))), F.lit(chunks)).cast("int")
    own = docs.select(chunk.alias("_chunk"), F.col(text_col).alias("_text"), *(F.col(f"`{f.name}`") for f in kept))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(chunks // 16))
    own = own.repartition(tasks, "_chunk")

    def texts_of(table: pa.Table) -> pa.Array:
        return pa.concat_arrays(table["_text"].chunks).fill_null("") if table.num_rows else pa.array([], pa.string())

    def send_anchors(table: pa.Table) -> pa.Table:
        return _send(table["_chunk"][0].as_py(), _anchors(words_of(texts_of(table)), width)[1], buckets)

    def send_windows(table: pa.Table, back: pa.Table) -> pa.Table:
        if not table.num_rows or not back.num_rows:
            return _send(0, np.zeros(0, np.uint64), buckets)
        words = words_of(texts_of(table))
        at, hashes = _anchors(words, width)
        hits = at[_among(hashes, _received(back))]
        # A window may start from PERIOD - 1 words before a repeated anchor up to the anchor itself.
        near = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts, windows = words.windows(width)
        return _send(table["_chunk"][0].as_py(), windows[np.cumsum(near)[starts] > 0], buckets)

    def clean(table: pa.Table, back: pa.Table) -> pa.Table:
        texts = texts_of(table)
        words = words_of(texts)
        starts, windows = words.windows(width)
        hits = starts[_among(windows, _received(back))] if back.num_rows else starts[:0]
        change = np.zeros(len(words.hashes) + 1, dtype=np.int32)
        np.add.at(change, hits, 1)
        np.add.at(change, hits + width, -1)
        removed = np.cumsum(change[:-1]) > 0
        gone = np.diff(np.append(0, np.cumsum(removed))[words.first])
        columns = [pa.array(np.diff(words.first), pa.int64()), pa.array(gone, pa.int64()), _without(texts, words, removed)]
        out = table.select([f.name for f in kept])
        for field, column in zip(new, columns, strict=True):
            out = out.append_column(field.name, column)
        return out

    by_chunk = own.groupBy("_chunk")
    anchors = _repeated(by_chunk.applyInArrow(send_anchors, _SENT)).groupBy("chunk")
    windows = _repeated(by_chunk.cogroup(anchors).applyInArrow(send_windows, _SENT)).groupBy("chunk")
    return by_chunk.cogroup(windows).applyInArrow(clean, StructType([*kept, *new]))


def words_joined(text: Column) -> Column:
    """The words of a text with one blank between them."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(words_joined(F.coalesce("clean_text", F.lit(""))), 256)
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
