"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. Between stages the documents are written to the
session's shared folder and read again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from chronofeat.llm import neardup, packing, pii, quality, repeats
from chronofeat.workspace import job_folder


def _with_text(docs: DataFrame, like: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text from another column, in the columns of ``like``."""
    new = docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
    return new.select(*like.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines; documents that fail as a whole go."""
    return _with_text(quality.line_quality(docs).where("kept"), docs, "clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents of which nothing is left go."""
    found = repeats.remove_repeats(docs)
    return _with_text(found.where("n_removed = 0 OR n_removed < n_words"), docs, "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _with_text(pii.redact(pii.find_pii(docs)), docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    folder = job_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
