"""Line-first quality rules: drop bad lines, then reject documents that lose too much text.

Each line is judged by its punctuation, symbols and boilerplate phrases. What fails is removed,
and a document goes only if its word statistics fail or if most of its text was in failing lines.
Everything is built-in functions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chronofeat.llm.frames import text_or_empty
from chronofeat.llm.spans import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of web page furniture. Prose may mention them, so a line must consist of little else.
BOILERPLATE = (
    r"(?i)\b(?:(?:copyright|[12][0-9]{3})\b.{0,80}?all rights reserved|cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|all rights reserved|"
    r"sign (?:in|up)|log ?in|subscribe|newsletter|read more|click here|skip to content|back to top|"
    r"share (?:this|on)|follow us|javascript|lorem ipsum)\b"
)
#: Lines of up to so many words may be furniture without being mostly such phrases.
FEW_WORDS = 5
CLOSED = r"[.!?:;,…。！？][\"'”’)\]]*\s*$"
#: Menus: three or more short items divided by bars, arrows or bullets.
NAVIGATION = r"^[^|>»•·]{1,30}(?:[|>»•·][^|>»•·]{1,30}){2,}$"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_starts(keys: Column) -> Column:
    """Indexes, ascending, of the keys that occur twice or more."""

    def few(twins: Column) -> Column:
        return F.filter(F.transform(keys, lambda k, i: F.when(F.array_contains(twins, k), i)), lambda i: i.isNotNull())

    def many() -> Column:  # equal keys are neighbours once sorted; then the indexes return to text order
        placed = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def twins(p: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                return F.get(p, i - 1)["k"].eqNullSafe(x["k"]) | F.get(p, i + 1)["k"].eqNullSafe(x["k"])

            return F.array_sort(F.transform(F.filter(p, twin), lambda x: x["i"]))

        return let(placed, twins)

    repeats = let(F.sort_array(keys), lambda s: F.filter(s, lambda k, i: F.get(s, i - 1) == k))
    # Looking every key up among a few repeated ones is cheaper than sorting keys with their indexes.
    return let(repeats, lambda r: F.when(F.size(r) == 0, F.array().cast("array<int>")).when(F.size(r) <= 48, few(r)).otherwise(many()))


def repeated_words(tokens: Column) -> Column:
    """How many words stand in a 3-word window that occurs twice or more in the same text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.coalesce(F.least(F.get(starts, j + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, x: n + x)

    def count(w: Column) -> Column:
        keys = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return let(let(keys, _repeated_starts), covered)

    return let(tokens, count)


def _phrases_only(line: Column, before: Column, after: Column) -> Column:
    """Whether a line is made of furniture phrases, and no part of a sentence that runs over several lines."""
    word = F.lit(r"[\p{L}\p{N}]+")
    n_words = F.regexp_count(line, word)
    mostly = 2 * F.regexp_count(F.regexp_replace(line, BOILERPLATE, " "), word) <= n_words

    def runs_on(one: Column, two: Column, neighbour: Column) -> Column:
        small = two.rlike(r"^\s*\p{Ll}") & ~one.rlike(r"[.!?…。！？][\"'”’)\]]*\s*$")
        return F.coalesce(small & (F.regexp_count(neighbour, word) > FEW_WORDS), F.lit(False))

    label = (n_words <= FEW_WORDS) & ~line.rlike(CLOSED)
    return line.rlike(BOILERPLATE) & (mostly | label) & ~runs_on(before, line, before) & ~runs_on(line, after, after)


def line_passes(line: Column, before: Column, after: Column, max_symbol_share: float) -> Column:
    """Whether a line that has a word is prose, not furniture. Cheap conditions come first.

    ``before`` and ``after`` are the lines around it, null at the ends of the text.
    """
    n_words = F.size(words(line))
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    furniture = (F.length(line) <= 160) & (_phrases_only(line, before, after) | line.rlike(NAVIGATION))
    # Without any closing mark, a long run of capitalised items is a list of links.
    links = ~line.rlike(r"[.!?:;,…。！？\"')\]]") & (n_words >= 8) & (F.regexp_count(line, F.lit(r"\b\p{Lu}")) > 0.8 * n_words)
    return ((symbols == 0) | (symbols <= max_symbol_share * n_words)) & ~furniture & ~links


def line_quality(
    docs: DataFrame,
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_percent: int = 50,
    max_symbol_share: float = 0.5,
) -> DataFrame:
    """Append word statistics, the verdict ``kept`` and ``clean_text`` (the lines that pass).

    ``base_failed`` holds for fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated 3-word windows. Other documents are kept unless over ``max_lost_percent`` of
    their word characters stand in failing lines. Lines without words never fail. A null text counts
    as empty: all counts 0, not kept. Columns of the input with these names are replaced.
    """
    text = text_or_empty(text_col)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def passing(all_lines: Column) -> Column:
        def stays(x: Column, i: Column) -> Column:
            around = F.get(all_lines, i - 1), F.get(all_lines, i + 1)
            return ~x.rlike(r"[^\x20\x09-\x0D]") | line_passes(x, *around, max_symbol_share)

        return F.filter(all_lines, stays)

    measured = docs.withColumn(
        "_words",
        let(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n"),
                F.length(F.array_join(w, "")).cast("long").alias("chars"),
                repeated_words(w).alias("repeated"),
            ),
        ),
    ).withColumn("clean_text", F.array_join(let(F.split(text, "\n"), passing), "\n"))
    w = F.col("_words")
    left = F.length(F.regexp_replace("clean_text", SPACE, ""))
    out = measured.withColumns(
        {
            "n_words": w["n"],
            "word_chars": w["chars"],
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": w["repeated"],
            "base_failed": (w["n"] < min_words) | (100 * w["repeated"] > max_repeat_percent * w["n"]),
            "_lost": 100 * (w["chars"] - left) > max_lost_percent * w["chars"],
        }
    )
    return out.withColumn("kept", ~F.col("base_failed") & ~F.col("_lost")).drop("_words", "_lost")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the keep verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return line_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
