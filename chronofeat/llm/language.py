"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each slot of the filter holds one bit per language. Looking up an n-gram reads a few slots and ANDs
them, which gives the set of all languages that know it. A text's language is the one whose bit is set
for most of its n-grams, after subtracting the hits that the filter's fill alone would give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from chronofeat.llm.frames import add_columns, map_arrow, slices, text_or_empty
from chronofeat.llm.wordhash import mix

UNKNOWN = "und"
#: Characters in an n-gram. Runs of other characters than letters count as one blank.
WIDTH = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter; made once in each process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' n-grams, and where each text's begin. Texts are padded with blanks."""
    folded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.cumsum([len(t) for t in folded])
    letter = _is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends - 1] = True
    keep[np.append(0, ends[:-1])] = True
    values = np.where(letter, codes, 32)[keep].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))[keep]
    hashes = np.zeros(max(0, len(values) - WIDTH + 1), dtype=np.uint64)
    for i in range(WIDTH):
        hashes = hashes * _BASE + values[i : i + len(hashes)]
    inside = owner[: len(hashes)] == owner[WIDTH - 1 :]
    return mix(hashes[inside]), np.searchsorted(owner[: len(hashes)][inside], np.arange(len(texts) + 1))


@dataclass
class LanguageFilter:
    """The trained filter: ``slots[i]`` has bit ``l`` set if some n-gram of language ``l`` maps there."""

    languages: list[str]
    slots: np.ndarray
    hashes: int

    def places(self, grams: np.ndarray) -> list[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        return [((grams + np.uint64(i) * step) % np.uint64(len(self.slots))).astype(np.int64) for i in range(self.hashes)]

    def add(self, grams: np.ndarray, language: int) -> None:
        for at in self.places(grams):
            self.slots[at, language // 64] |= np.uint64(1 << (language % 64))

    def find(self, grams: np.ndarray) -> np.ndarray:
        """Language sets of n-grams, 64 languages to a column."""
        first, *rest = self.places(grams)
        out = self.slots[first]
        for at in rest:
            out &= self.slots[at]
        return out

    def false_rate(self) -> np.ndarray:
        """For each language, how often an n-gram it doesn't know seems known."""
        bits = [(self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) for i in range(len(self.languages))]
        return np.array([b.mean() ** self.hashes for b in bits])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        grams, begins = ngrams(texts)
        sets, size = self.find(grams), np.diff(begins)
        counts = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            hit = (sets[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
            counts[:, i] = np.diff(np.append(0, np.cumsum(hit.astype(np.int64)))[begins])
        false = self.false_rate()
        counts = np.clip((counts - size[:, None] * false) / (1 - false), 0, None)
        best, total = counts.argmax(axis=1), counts.sum(axis=1)
        names, scores = [], []
        for i in range(len(texts)):
            known = size[i] > 0  # a single letter, padded, is one n-gram
            names.append(self.languages[best[i]] if known else UNKNOWN)
            scores.append(float(counts[i, best[i]] / total[i]) if known and total[i] else 0.0)
        return names, scores


def train(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    key_col: str = "doc_id",
    sample_rows: int = 5_000,
    share: float = 0.3,
    slots_per_gram: int = 16,
    hashes: int = 4,
) -> LanguageFilter:
    """Fit a filter on about ``sample_rows`` labelled rows of each language, drawn by a hash of the key.

    A language with fewer rows is learned from all of them, however large the table is. Without labelled
    rows nothing is learned, and all texts are of an unknown language.

    An n-gram belongs to every language in which it is at least ``share`` times as frequent as in the
    language that uses it most. Languages are ordered by rows, so ties go to the more common one.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).collect()
    if not sizes:
        return LanguageFilter([], np.zeros((1, 1), np.uint64), hashes)
    languages = [r[0] for r in sizes]
    number = {name: i for i, name in enumerate(languages)}
    bounds = F.create_map(*(F.lit(x) for name, n in sizes for x in (name, int(min(1.0, sample_rows / n) * (1 << 20)) + 1)))
    drawn = labelled.where(F.pmod(F.xxhash64(key_col), F.lit(1 << 20)) < F.element_at(bounds, F.col(lang_col)))

    def count(batches):  # n-grams of each batch, counted before they are shuffled
        for batch in batches:
            done = 0
            for part in slices(batch.column(0)):
                names = batch.column(1).slice(done, len(part)).to_pylist()
                done += len(part)
                grams, begins = ngrams(part.to_pylist())
                owner = np.repeat([number[n] for n in names], np.diff(begins))
                for i in np.unique(owner):
                    gram, n = np.unique(grams[owner == i], return_counts=True)
                    columns = [pa.array(gram.view(np.int64)), pa.array(np.full(len(gram), i)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["gram", "language", "n"])

    schema = StructType([StructField(c, LongType()) for c in ("gram", "language", "n")])
    counted = map_arrow(drawn.select(text_or_empty(text_col), lang_col), count, schema)
    table: pd.DataFrame = counted.groupBy("gram", "language").agg(F.sum("n").alias("n")).where("n > 1").toPandas()
    table["part"] = table["n"] / table.groupby("language")["n"].transform("sum")
    table = table[table["part"] >= share * table.groupby("gram")["part"].transform("max")]
    size = max(1024, slots_per_gram * int(table.groupby("language").size().max() if len(table) else 1))
    out = LanguageFilter(languages, np.zeros((size, -(-len(languages) // 64)), np.uint64), hashes)
    for language, rows in table.groupby("language"):
        out.add(rows["gram"].to_numpy().view(np.uint64), int(language))
    return out


def identify(docs: DataFrame, trained: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score``, the winner's share of all languages' corrected hits.

    Null texts and texts without letters get ``und`` and 0. Texts of which no n-gram is known get the
    most common language and 0. Columns of the input with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, scores = shared.value.predict(texts.to_pylist())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, text_col, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return identify(docs.drop("lang"), train(docs.where(~F.col("held_out")))).select("doc_id", "held_out", "lang_pred", "score")
