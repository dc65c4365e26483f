"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Emails, IPv4 addresses, payment cards and phone numbers are reported wherever their pattern and
validator agree. Bank accounts (IBAN) need their country's length and a right mod-97 remainder, and national
ids, which have no checksum, need a telling word nearby. All of it is built-in functions over one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chronofeat.llm.frames import text_or_empty
from chronofeat.llm.spans import fold, let, match_spans

#: Code points on each side of a match in which context words count.
CONTEXT = 48


@dataclass(frozen=True)
class Detector:
    """A kind of personal data. ``score`` holds for a confirmed match, ``boost`` is added for context."""

    kind: str
    pattern: str
    score: float
    context: str
    boost: float = 0.3


#: Characters in an account number, and the countries whose numbers have that many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())

# Possessive quantifiers and look-behinds keep long runs of one character linear. They find the same
# matches as the plain patterns: a run that fails at its first character fails at all of them.
DETECTORS = (
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, r"e-?mail|contact|mailto"),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|address|host|server"),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, r"card|visa|mastercard|amex|payment"),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"phone|call|mobile|tel\b|fax"),
    Detector("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", 0.7, r"iban|account|bank"),
    Detector("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security|national id|taxpayer", 0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(match: Column) -> Column:
    return F.translate(match, " ().+-", "")


def _mod97(match: Column) -> Column:
    """Remainder of an account number read as the standard says: first four characters last, A = 10."""
    plain = F.translate(match, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")

    def add(rest: Column, char: Column) -> Column:
        value = F.instr(F.lit(_ALPHABET), char) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add)


def _confirmed(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(n.between(12, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _spans(text: Column, order: int, d: Detector) -> Column:
    def score(near: Column) -> Column:
        return F.least(F.lit(1.0), d.score + F.when(F.lower(near).rlike(d.context), d.boost).otherwise(0.0))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(
            start.cast("int").alias("start"),
            F.lit(order).alias("order"),
            end.cast("int").alias("end"),
            F.lit(d.kind).alias("kind"),
            value.alias("score"),
        )

    if d.kind == "national_id":
        # One heading may stand over a long list, so ids at most CONTEXT apart share what is near any of them.
        def group(start: Column, end: Column, near: Column) -> Column:
            own = F.substring(near, F.least(start, F.lit(CONTEXT)) + 1, end - start)
            return F.struct(start.alias("start"), own.alias("text"), score(near).alias("score"))

        def members(g: Column) -> Column:
            return match_spans(g["text"], d.pattern, lambda _: F.lit(True), lambda a, b, _: span(g["start"] + a, g["start"] + b, g["score"]))

        groups = match_spans(text, rf"{d.pattern}(?:(?s:.{{0,{CONTEXT}}}?){d.pattern})*+", lambda _: F.lit(True), group, CONTEXT)
        return F.flatten(F.transform(groups, members))
    # What only looks like an account number may reach into a real one, so these are tried from every start.
    return match_spans(text, d.pattern, lambda m: _confirmed(d.kind, m), lambda a, b, near: span(a, b, score(near)), CONTEXT, overlapping=d.kind == "iban")


def find_pii(docs: DataFrame, text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """Append ``pii``: spans (start, order, end, kind, score) by start, then kind.

    Offsets are code points, ends exclusive. The four base kinds always stay; others need ``threshold``
    after context words were weighed. Spans of different kinds may overlap. A null or empty text gives
    an empty array; a column named ``pii`` is replaced.
    """
    text = text_or_empty(text_col)
    spans = F.concat(*(_spans(text, i, d) for i, d in enumerate(DETECTORS)))
    sure = F.filter(spans, lambda s: (s["order"] < len(BASE_KINDS)) | (s["score"] >= threshold))
    return docs.withColumn("pii", F.array_sort(sure))


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "pii") -> DataFrame:
    """Replace each span in the text by its kind in brackets; overlapping spans are covered whole."""
    text = F.col(text_col)
    none = F.array().cast("array<string>")

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        gap = F.substring(text, at + 1, F.greatest(s["start"] - at, F.lit(0)))
        return F.greatest(at, s["end"]), F.when(s["end"] > at, F.array(gap, label)).otherwise(none)

    clean = let(
        fold(F.col(spans_col), none, step),
        lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.lit(2**31 - 1))),
    )
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, clean).otherwise(text))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("pii", lambda s: s["order"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_pii(docs).select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("pii")).alias("spans"),
    )
