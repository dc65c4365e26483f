"""Best-fit packing of tokenized documents into training sequences.

Sequences have several capacities: tokens, pieces and attention cost (the sum of squared lengths).
Pieces are placed longest first. Among the open sequences that can take a piece under every capacity,
the best one has the smallest weighted norm of what would stay free, or the largest weighted dot
product of what is free and what the piece needs.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chronofeat.llm.frames import durable, map_arrow, slices, text_or_empty

#: Distinct words whose ids a Python worker remembers; beyond that it starts anew.
WORD_CACHE = 300_000
#: Text bytes that are taken apart into distinct words at once.
WORD_SLICE = 4 << 20
#: Pieces that are packed together. A group wastes about one sequence in thousands.
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each resource weighs in choosing a sequence."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"  # or "dot"

    @property
    def longest(self) -> int:
        """Tokens of the longest piece that an empty sequence takes under every capacity."""
        return min(self.tokens, isqrt(self.attention))


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. Lengths are from 1 to ``capacity.longest``."""
    if len(lengths) and (lengths.min() < 1 or lengths.max() > capacity.longest or capacity.pieces < 1):
        raise ValueError(f"no sequence takes a piece of {lengths.max()} tokens")
    most = np.array([capacity.tokens, capacity.pieces, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.empty((3, 1024))  # of the open sequences, as shares of the capacities
    number = np.empty(1024, np.int64)
    n_open = n_all = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=1) / most[0]
    for i in order:
        length = int(lengths[i])
        need = np.array([length, 1, length * length]) / most
        left = free[:, :n_open] - need[:, None]
        fits = left.min(axis=0, initial=np.inf) >= -1e-12
        if fits.any():
            if capacity.rule == "dot":
                score = -((weights * need) @ free[:, :n_open])
            else:
                score = weights @ (left * left)
            at = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            if n_open == free.shape[1]:
                free = np.concatenate([free, np.empty_like(free)], axis=1)
                number = np.concatenate([number, np.empty_like(number)])
            at, n_open = n_open, n_open + 1
            free[:, at], number[at] = 1.0, n_all
            n_all += 1
        sequence[i], offset[i] = number[at], round((1 - free[0, at]) * most[0])
        free[:, at] -= need
        if free[0, at] < smallest - 1e-12 or free[1, at] < 0.5 / most[1]:  # closed: the last open one takes its place
            n_open -= 1
            free[:, at], number[at] = free[:, n_open], number[n_open]
    return sequence, offset


#: A run of letters that normalizing only lower-cases, and the ASCII marks after it.
_PLAIN = "^[A-Za-zÀ-ÖØ-öø-įı-žЀ-ҁ]+[[:punct:]]*$"
_MARKS = "([[:punct:]]+)$"

#: Byte-level vocabularies write each byte as a visible character, and those that are none as one from 256 on.
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
_BYTE_LETTERS[32] = 32  # spaces stay between words


def _byte_letters(text: str) -> str:
    return text if text.isascii() else _BYTE_LETTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")


def _joined(words: pa.Array, together: int) -> list[str]:
    """The words with spaces between them, ``together`` to a string."""
    cuts = pa.array([*range(0, len(words), together), len(words)], pa.int32())
    return _strings(pc.binary_join(pa.ListArray.from_arrays(cuts, words), " "))


def _runs_of(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` one after another, and where each one begins there, with the end of the last."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])], upto


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Token ids of texts by a tokenizer that lower-cases and never joins across spaces or line feeds.

    Each slice of texts is taken apart into its distinct words, and a word's ids are remembered. Most new words
    are letters and closing marks, which such a tokenizer keeps apart. If its vocabulary tells where a word ends,
    those parts skip its normalizer and its splitting, which take most of its time. Other words go through it whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix") if "ByteLevel" in json.dumps(spec["pre_tokenizer"]) else None
        self.parts = None
        if suffix:
            bare = {"normalizer": None, "pre_tokenizer": {"type": "CharDelimiterSplit", "delimiter": " "}, "post_processor": None}
            self.parts = Tokenizer.from_str(json.dumps(spec | bare | {"added_tokens": [], "truncation": None, "padding": None}))
            vocabulary = self.parts.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])  # word n has the ids from ends[n] to ends[n + 1]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Add the ids of new words, and return the words' numbers."""
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False) & (self.parts is not None)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        first, names = len(self.numbers), _strings(words.take(pa.array(order)))
        self.numbers.update(zip(names, range(first, first + len(names)), strict=True))
        if plain.any():
            letters = words.filter(pa.array(plain))
            marked = pc.match_substring_regex(letters, _MARKS).to_numpy(zero_copy_only=False)
            text = _joined(pc.replace_substring_regex(letters, _MARKS, r" \1"), len(letters))[0].lower()
            parts = pc.split_pattern(pa.array([text]), " ").flatten().dictionary_encode()
            made = self.parts.encode_batch_fast([_byte_letters(t) for t in _joined(parts.dictionary, 100)], add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in made])
            ends = np.concatenate([[0], np.flatnonzero(self.last[ids]) + 1])
            at = parts.indices.to_numpy()
            ids, upto = _runs_of(ids, ends[at], np.diff(ends)[at])
            self.ends.frombytes((len(self.ids) + upto[np.cumsum(1 + marked)]).astype(np.int64).tobytes())
            self.ids.frombytes(ids.tobytes())
        for e in self.tokenizer.encode_batch_fast(names[int(plain.sum()) :], add_special_tokens=False):
            self.ids.extend(e.ids)
            self.ends.append(len(self.ids))
        numbers = np.empty(len(order), np.int64)
        numbers[order] = np.arange(first, first + len(order))
        return numbers

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if not len(texts):
            return []
        if len(self.numbers) > WORD_CACHE:
            self._forget()
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        numbers = np.array([self.numbers.get(w, -1) for w in _strings(coded.dictionary)])
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = self._remember(coded.dictionary.take(pa.array(new)))
        ends = np.frombuffer(self.ends, np.int64)
        at = numbers[coded.indices.to_numpy()]
        ids, upto = _runs_of(np.frombuffer(self.ids, "<u4"), ends[at], ends[at + 1] - ends[at])
        raw = ids.tobytes()
        cuts = (4 * upto[words.offsets.to_numpy() - words.offsets[0].as_py()]).tolist()
        return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


_PIECES = ("piece", "start", "length", "ids_crc32")
_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each vocabulary in this worker process, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, key_col: str, text_col: str, most: int, end_id: int = 0) -> DataFrame:
    """(key, piece, start, length, ids_crc32): each text's ids and ``end_id``, cut only beyond ``most``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    key = docs.schema[key_col]
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            done = 0
            for part in slices(batch.column(1), WORD_SLICE):
                source, made = [], []
                for i, ids in enumerate(encoder.encode(part)):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * most)):
                        piece = ids[start : start + 4 * most]
                        source.append(done + i)
                        made.append((n, start // 4, len(piece) // 4, zlib.crc32(piece)))
                done += len(part)
                columns = [pa.array(c, pa.int64()) for c in zip(*made, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *columns], names=[key.name, *_PIECES])

    texts = docs.select(key_col, text_or_empty(text_col).alias("text"))
    return map_arrow(texts, run, StructType([key, *(StructField(c, LongType()) for c in _PIECES)]))


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    capacity: Capacity = Capacity(),
) -> DataFrame:
    """Pieces of all texts with the sequence and offset where each one stands.

    A document is its token ids and a closing id 0, so null and empty texts have length 1. Documents
    longer than a sequence takes are cut into full pieces and a rest. Each repeated row is packed on its own.
    The pieces are written once and dealt evenly, so no group grows with the input or with a key.
    """
    pieces = durable(tokenize_pieces(docs, tokenizer_file, key_col, text_col, capacity.longest))
    groups = -(-pieces.count() // GROUP_PIECES)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            sequence, offset = best_fit(table["length"].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            out = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from out.to_batches()

    return map_arrow(pieces.repartition(max(1, groups)), run, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
