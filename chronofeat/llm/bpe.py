"""Byte-level BPE encoding and decoding, merging many words at once.

The vocabulary of a public tokenizer is applied, not trained. Each distinct new word is encoded once:
the symbols of all new words lie in one flat array, and a merge round joins the lowest-ranked pair of
every word that still has one. Ranks come from a binary search over the sorted pairs.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from chronofeat.llm.frames import add_columns

#: How byte-level tokenizers of this family split text before merging.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: White space other than single blanks and line feeds between words, where cutting needs the full rules.
ODD_SPACE = re.compile(r"[\x00\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|[ \n][ \n]|[ \n]$")
#: Distinct chunks of text whose ids a Python worker remembers.
CACHE = 400_000
_NONE = np.int64(1) << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        table |= {i: t.encode() for t, i in self.special.items()}
        parts = [table.get(i, b"") for i in range(max(table) + 1)]
        self.all_bytes = np.frombuffer(b"".join(parts), np.uint8)  # of all tokens, and where each one begins
        self.begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in letters.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        self.split = regex.compile(SPLIT)
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.known: dict[str, bytes] = {"": b""}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        rank = np.full(len(symbols), _NONE)  # of the pair that starts at each symbol
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(symbols[inner], symbols[inner + 1])
        done_word, done_symbol = [], []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            finished = lowest == _NONE
            if finished.any():
                done_word.append(word[finished])
                done_symbol.append(symbols[finished])
                left = ~finished
                symbols, word, rank, lowest = symbols[left], word[left], rank[left], lowest[left]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # In a run like "aaaa" the pairs overlap: from the left, every other one merges.
            chained = np.concatenate([[False], np.diff(hit) == 1]) & (word[hit] == word[np.maximum(hit - 1, 0)])
            if chained.any():
                start = np.flatnonzero(~chained)
                place = np.arange(len(hit)) - np.repeat(start, np.diff(np.append(start, len(hit))))
                hit = hit[place % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):  # only pairs beside a merged symbol are new
                pair = np.minimum(changed + 1, len(word) - 1)
                joined = (pair > changed) & (word[pair] == word[changed])
                rank[changed] = np.where(joined, self._rank(symbols[changed], symbols[pair]), _NONE)
        if not done_word:
            return [b""] * len(words)
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        raw = symbols[order].astype("<i4").tobytes()
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        return [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _chunks(self, text: str) -> list[str]:
        """Pieces of a text that never merge with each other."""
        if ODD_SPACE.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text. Special tokens in a text become their own ids."""
        parts: list[list[str]] = []
        for text in texts:
            if self.cut and (found := self.cut.findall(text)):
                between = self.cut.split(text)
                chunks = self._chunks(between[0])
                for token, more in zip(found, between[1:], strict=True):
                    chunks += [token, *self._chunks(more)]
                parts.append(chunks)
            else:
                parts.append(self._chunks(text))
        known = self.known
        new = list({c for chunks in parts for c in chunks if c not in known})
        words = [[c] if c in self.special else self.split.findall(c) for c in new]
        plain = list({w for ws in words for w in ws if w not in self.special and w not in known})
        ids = dict(zip(plain, self.merge([w.encode() for w in plain]), strict=True))
        ids |= {t: np.array([i], dtype="<i4").tobytes() for t, i in self.special.items()}
        more = {c: b"".join([ids[w] if w in ids else known[w] for w in ws]) for c, ws in zip(new, words, strict=True)}
        if len(known) < CACHE:
            known |= more
            return [b"".join([known[c] for c in chunks]) for chunks in parts]
        return [b"".join([known[c] if c in known else more[c] for c in chunks]) for chunks in parts]


_loaded: dict[int, ByteBpe] = {}


def _vocabulary(tokenizer_json: str) -> ByteBpe:
    """One encoder for each vocabulary in this worker process, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded[key] = ByteBpe(tokenizer_json)
    return _loaded[key]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the runs that begin at ``starts``, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Append ``tokens`` (array<int>) and ``decoded``, the text that these ids stand for.

    Null and empty texts give an empty array and an empty text. Bytes that are no valid UTF-8 after
    decoding become U+FFFD. Columns of the input with these names are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        bpe = _vocabulary(vocabulary.value)
        made = bpe.encode(texts.to_pylist())
        ids = np.frombuffer(b"".join(made), dtype="<i4")
        offsets = np.concatenate([[0], np.cumsum([len(m) // 4 for m in made])])
        raw, begins = bpe.all_bytes, bpe.begins
        lengths = begins[ids + 1] - begins[ids]
        data = raw[_spread(begins[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        decoded = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
        return [tokens, pa.array(decoded, pa.string())]

    fields = [StructField("tokens", ArrayType(IntegerType(), False)), StructField("decoded", StringType())]
    return add_columns(docs, text_col, fields, compute)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    made = encode(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return made.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
