"""Pack tokenized documents so that every sequence holds its sources in the target proportions.

Each source is a queue of tokens. For every sequence, each queue earns its share of tokens and gives as many
whole ones as it has earned; what is left over, less than a token, is carried to the next sequence. Since
documents may be cut, the whole schedule is a formula of the queues' totals: any task can tell what each
queue has given before any sequence. So the tasks place their documents side by side, and a deficit passes
from one partition to the next without waiting for it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from chronofeat.llm.frames import durable, map_arrow, slices, text_or_empty
from chronofeat.llm.packing import WORD_SLICE, word_encoder

#: Rows up to which the table of queue positions is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 200_000


class Schedule:
    """What each of some queues has given before any place in the output.

    A queue that runs dry leaves its share to the others, in proportion to their targets, so the output has
    phases. A queue without a target comes last. Every other target must be worth a token or more for each
    sequence: rounding could take back a token of smaller ones. In a phase of ``n`` tokens the
    first ``q`` queues give ``c``, and of its first ``x`` tokens ``c * x // n``; the differences between
    neighbours add up to ``x`` exactly.
    """

    def __init__(self, tokens: list[int], targets: list[float] | None, length: int) -> None:
        self.length, self.total = length, sum(tokens)
        self.starts: list[int] = []
        self.before: list[list[int]] = []  # what the first q queues gave before the phase
        self.given: list[list[int]] = []  # what they give in it
        left, shares = list(tokens), [Fraction(t) for t in targets or tokens]
        while any(left):
            active = [q for q, n in enumerate(left) if n and shares[q]]
            if not active:
                shares = [Fraction(1) for _ in left]
                continue
            first = min(active, key=lambda q: left[q] / shares[q])
            phase = [int(left[first] / shares[first] * shares[q]) if q in active else 0 for q in range(len(left))]
            self.starts.append(self.total - sum(left))
            self.before.append([0, *accumulate(n - m for n, m in zip(tokens, left, strict=True))])
            self.given.append([0, *accumulate(phase)])
            left = [n - m for n, m in zip(left, phase, strict=True)]

    def upto(self, queues: int, place: int) -> int:
        """Tokens that the first ``queues`` queues gave before an output place."""
        place = min(place, self.total)
        phase = max(bisect_right(self.starts, place) - 1, 0)
        given = self.given[phase]
        return self.before[phase][queues] + given[queues] * (place - self.starts[phase]) // given[-1]

    def pieces(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, end, sequence, offset) of all pieces of a queue's tokens from ``start`` to ``end``."""
        size = self.length

        def given(sequence: int) -> int:
            return self.upto(queue + 1, sequence * size) - self.upto(queue, sequence * size)

        sequence = bisect_right(range(-(-self.total // size) + 1), start, key=given) - 1
        low, high = self.upto(queue, sequence * size), self.upto(queue + 1, sequence * size)
        while start < end:
            next_low, next_high = (self.upto(q, (sequence + 1) * size) for q in (queue, queue + 1))
            stop = min(next_high - next_low, end)
            if start < stop:
                yield start, stop, sequence, next_low - low + start - (high - low)
                start = stop
            sequence, low, high = sequence + 1, next_low, next_high


def _tokens(docs: DataFrame, tokenizer_file: str, key_col: str, text_col: str, source_col: str, end_id: int) -> DataFrame:
    """(key, source, part, before, n, ids): ``before`` counts the source's tokens earlier in the partition."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    key = docs.schema[key_col]
    fields = [StructField("source", StringType()), StructField("part", IntegerType()), StructField("before", LongType())]
    fields += [StructField("n", LongType()), StructField("ids", BinaryType())]
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        encoder, part, seen = word_encoder(vocabulary.value), TaskContext.get().partitionId(), {}
        stored = "<u2" if max(end_id, encoder.tokenizer.get_vocab_size()) < 1 << 16 else "<u4"
        for batch in batches:
            done = 0
            for texts in slices(batch.column(2), WORD_SLICE):
                sources = batch.column(1).slice(done, len(texts))
                before, sizes, ids = [], [], []
                for source, made in zip(sources.to_pylist(), encoder.encode(texts), strict=True):
                    made += end
                    before.append(seen.get(source, 0))
                    sizes.append(len(made) // 4)
                    seen[source] = before[-1] + sizes[-1]
                    ids.append(np.frombuffer(made, "<u4").astype(stored).tobytes())
                columns = [batch.column(0).slice(done, len(texts)), sources, pa.array([part] * len(texts), pa.int32())]
                columns += [pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=[key.name, *(f.name for f in fields)])

    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source")
    return map_arrow(docs.select(key_col, source, text_or_empty(text_col).alias("_text")), run, StructType([key, *fields]))


def _queues(totals: DataFrame, length: int, targets: Mapping[str, float] | None) -> tuple[list[list[str]], list[int]]:
    """Sources of each queue, and its tokens. The last queue also takes all sources that are not listed.

    Without targets, a source has its own queue if every sequence gets a token of it. There are at most
    ``length`` such sources, so the list is short however many sources there are.
    """
    every = totals.agg(F.sum("n")).first()[0] or 0
    if targets:
        low = [s for s, t in targets.items() if not t * length >= sum(targets.values())]
        if low:
            raise ValueError(f"targets below one token for each sequence: {low}")
        own = {r["source"]: r["n"] for r in totals.where(F.col("source").isin(*targets)).collect()}
        rest = every - sum(own.values())
        return [*([s] for s in targets), []], [*(own.get(s, 0) for s in targets), rest]
    large = totals.where(F.col("n") * length >= every).orderBy(F.desc("n"), "source").collect()
    tokens = [r["n"] for r in large] or [0]
    tokens[-1] += every - sum(tokens)
    return [[r["source"]] for r in large] or [[]], tokens


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    length: int = 2048,
    targets: Mapping[str, float] | None = None,
    end_id: int = 1,
) -> DataFrame:
    """(key, source, start, length, ids_crc32, doc_tokens, sequence_id, offset) of all pieces of all texts.

    A document is its token ids and a closing ``end_id``. Every sequence but the last one is full, and each
    source fills its target share of it, to within a token. ``targets`` maps sources to proportions; once a
    source runs dry the others share its part, and sources without a target follow at the end. By default
    each source's share is that of its tokens, so that all run out together; sources too small to have a
    token in each sequence then share a queue with the smallest other one.

    Null and empty texts are a closing id alone. A null source counts as an empty name. Each repeated row is
    packed on its own. No documents give no rows.
    """
    spark = docs.sparkSession
    rows = durable(_tokens(docs, tokenizer_file, key_col, text_col, source_col, end_id))
    counts = durable(rows.groupBy("part", "source").agg(F.sum("n").alias("n")))
    names, tokens = _queues(counts.groupBy("source").agg(F.sum("n").alias("n")), length, targets)
    schedule = Schedule(tokens, [*targets.values(), 0] if targets else None, length)

    listed = [(source, i) for i, sources in enumerate(names) for source in sources]
    queue = F.coalesce("queue", F.lit(len(names) - 1)).alias("queue")
    known = counts.join(F.broadcast(spark.createDataFrame(listed, "source string, queue int")), "source", "left").select("part", "source", "n", queue)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    begins = known.select("part", "source", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    if counts.count() <= BROADCAST_ROWS:
        begins = F.broadcast(begins)
    placed = rows.join(begins, ["part", "source"]).select(key_col, "source", "queue", (F.col("begin") + F.col("before")).alias("begin"), "n", "ids")
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = StructType([docs.schema[key_col], StructField("source", StringType()), *(StructField(c, LongType()) for c in numbers)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, made = [], []
            for i, (of, begin, n, ids) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)):
                data = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                for a, b, sequence, offset in schedule.pieces(of, begin, begin + n):
                    row_of.append(i)
                    a, b = a - begin, b - begin
                    made.append((a, b - a, zlib.crc32(data[a:b]), n, sequence, offset))
            if made:
                taken = [batch.column(i).take(pa.array(row_of)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*taken, *(pa.array(c, pa.int64()) for c in zip(*made, strict=True))], names=schema.names)

    return map_arrow(placed, run, schema)


def documents_by_mixture(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, each with the corpus's own mixture of sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return pack_mixture(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
