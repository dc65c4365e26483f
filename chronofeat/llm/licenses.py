"""License detection by ordered signature rules.

A document that holds none of the keywords costs one scan. Others are tried only against the rules
whose own keyword they hold. Where detections overlap, one that lies inside a detection of higher
priority (or a longer one of the same priority) is dropped, so that "GNU Lesser General Public
License" does not also count as a bare "General Public License".
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chronofeat.llm.frames import text_or_empty
from chronofeat.llm.spans import let, match_spans

#: What words are made of (after folding A-Z): ASCII digits and letters, and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Exact phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Families of licenses: label, full name as a pattern, abbreviation if it has one, and versions.
FAMILIES = (
    ("gpl", r"gnu general public licen[sc]e", "gpl", ("1", "2", "3")),
    ("lgpl", r"gnu (?:lesser|library) general public licen[sc]e", "lgpl", ("2", "2.1", "3")),
    ("agpl", r"(?:gnu )?affero general public licen[sc]e", "agpl", ("1", "3")),
    ("gfdl", r"gnu free documentation licen[sc]e", "gfdl", ("1.1", "1.2", "1.3")),
    ("apache", r"apache (?:software )?licen[sc]e", "", ("1", "1.1", "2")),
    ("mpl", r"mozilla public licen[sc]e", "mpl", ("1", "1.1", "2")),
    ("epl", r"eclipse public licen[sc]e", "epl", ("1", "2")),
    ("cddl", r"common development and distribution licen[sc]e", "cddl", ("1", "1.1")),
    ("eupl", r"european union public licen[sc]e", "eupl", ("1", "1.1", "1.2")),
    ("osl", r"open software licen[sc]e", "", ("1", "1.1", "2", "2.1", "3")),
    ("afl", r"academic free licen[sc]e", "", ("1.1", "1.2", "2", "2.1", "3")),
    ("artistic", r"(?:perl )?artistic licen[sc]e", "", ("1", "2")),
    ("lppl", r"latex project public licen[sc]e", "lppl", ("1", "1.1", "1.2", "1.3")),
    ("php", r"php licen[sc]e", "", ("3", "3.01")),
    ("python", r"(?:python software foundation|psf|python) licen[sc]e", "", ("2",)),
    ("zpl", r"zope public licen[sc]e", "", ("1.1", "2", "2.1")),
    ("cecill", r"cecill(?:[ -][bc])? free software licen[sc]e", "cecill", ("1", "1.1", "2", "2.1")),
    ("ofl", r"(?:sil )?open font licen[sc]e", "", ("1", "1.1")),
    ("boost", r"boost software licen[sc]e", "", ("1",)),
    ("odbl", r"open database licen[sc]e", "odbl", ("1",)),
    ("ms-pl", r"microsoft public licen[sc]e", "ms-pl", ()),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "ms-rl", ()),
    ("mit", r"(?:mit|x11|expat)(?:[/-](?:mit|x11|expat))? licen[sc]e|licensed under mit\b", "", ()),
    ("isc", r"\bisc licen[sc]e", "", ()),
    ("bsd", r"bsd(?:[- ]style)? licen[sc]e", "", ()),
    ("zlib", r"zlib(?:/libpng)? licen[sc]e", "", ()),
    ("wtfpl", r"do what the f\S+ you want to public licen[sc]e", "wtfpl", ()),
)
#: Numbers of clauses and other names that tell the BSD licenses apart.
BSD = {"2": r"2|two|simplified", "3": r"3|three|new|modified|revised", "4": r"4|four|original"}
#: Sentences of well-known license texts, which identify a license without its name. A keyword is a
#: single word, so that no line break can part it.
GRANTS = (
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", "granted"),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", "permission"),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification", "redistribution"),
    ("zlib", r"the origin of this software must not be misrepresented", "misrepresented"),
    ("gpl", r"you can redistribute it and/or modify it under the terms of the gnu general", "redistribute"),
    ("lgpl", r"you can redistribute it and/or modify it under the terms of the gnu lesser", "redistribute"),
    ("apache-2", r"you may not use this file except in compliance with the license", "compliance"),
    ("unlicense", r"this is free and unencumbered software", "unencumbered"),
    ("unlicense", r"released into the public domain", "domain"),
    # BSD texts reserve all rights right before they grant some.
    ("proprietary", r"all rights reserved(?!\.? (?:redistribution and use|permission))", "reserved"),
    ("proprietary", r"proprietary and confidential", "confidential"),
)
CC_PARTS = {"by": "attribution", "nc": "non-?commercial", "sa": "share-?alike", "nd": "no-?deriv(?:ative)?s?(?: works)?"}
CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1", "2", "2.5", "3", "4")
#: Short Creative Commons names are too common as letters for a plain keyword. They begin where a rule
#: (at a word boundary) or an exact phrase (after anything but ``WORD``, so also after "_") may begin.
CC_SHORT = rf"(?i)(?:\b|(?<!{WORD}))cc(?:0\b|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by)"
#: Comment marks at the begin of lines, and at their end as in boxes.
MARKS = r"(?im)^[ \t]*(?:[*#;%>|!/\"'-]+|\.\.|@?rem\b|dnl\b)[ \t]*|(?<![ \t*#|/])[ \t*#|/]++$"
#: White space between words; not before the number of a list item, which is no version.
BREAK = r"(?i)(?<=version)\s++|(?<!\s)\s++(?![0-9]+[.)]\s)"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: str
    pattern: str


def rules() -> list[Rule]:
    """All signature rules, most telling first: identifiers, versioned names, grants, bare names."""
    out = []

    def version(v: str) -> str:
        return v.replace(".", r"\.") + (r"(?:\.0)?" if "." not in v else "") + r"(?![0-9]|\.[0-9])"

    for label, name, short, versions in FAMILIES:
        names = [(name, "licen")] + ([(rf"\b{short}", short)] if short else [])
        for pattern, keyword in names:
            for v in versions:
                number = rf"(?:,? ?\(?(?:version |ver\.? ?|v\.? ?)|[ -])?{version(v)}\)?"
                out.append(Rule(f"{label}-{v}", 30, keyword, rf"(?:{pattern}){number}"))
            out.append(Rule(label, 10, keyword, rf"(?:{pattern})\b"))
        for v in versions:
            tag = rf"spdx-license-identifier:\s*{label}-{version(v)}(?:-only|-or-later|\+)?"
            out.append(Rule(f"{label}-{v}", 40, "spdx", tag))
    for n, other in BSD.items():
        out.append(Rule(f"bsd-{n}", 30, "bsd", rf"\b(?:{other})(?:[- ]clause)? bsd|\bbsd[- ]{n}(?:[- ]clause)?\b"))
    for parts in CC_LICENSES:
        long = r"[ -]+".join(CC_PARTS[p] for p in parts.split("-"))
        more = r"(?![ -](?:nc|nd|sa|non|no-|share))"
        full = rf"creative commons[ -]+(?:{parts.replace('-', '[ -]')}|{long}){more}"
        for name, keyword in ((full, "commons"), (rf"\bcc[ -]+{parts.replace('-', '[ -]')}{more}", "cc")):
            for v in CC_VERSIONS:
                out.append(Rule(f"cc-{parts}-{v}", 30, keyword, rf"{name}(?: licen[sc]e)?[ ,-]*(?:version |v)?{version(v)}"))
            out.append(Rule(f"cc-{parts}", 20, keyword, name))
        for v in CC_VERSIONS:
            url = rf"creativecommons\.org/licenses/{parts}/{version(v)}"
            out.append(Rule(f"cc-{parts}-{v}", 40, "creativecommons.org", url))
    out.append(Rule("cc0", 30, "cc", r"\bcc0\b"))
    out += [Rule(label, 25, keyword, pattern) for label, pattern, keyword in GRANTS]
    return out


def _phrase(phrase: str) -> str:
    return rf"(?<!{WORD})(?i:{GAP.join(phrase.split())})(?!{WORD})"


def _unwrapped(text: Column) -> Column:
    """The text with one blank for each line break, as the rules' patterns have it."""
    return F.regexp_replace(F.regexp_replace(text, MARKS, ""), BREAK, " ")


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def _keywords(text: Column) -> Column:
    """The rules' keywords that the text holds."""
    words = F.array(*(F.lit(k) for k in sorted({r.keyword for r in rules()} - {"cc"})))
    plain = let(F.lower(text), lambda low: F.filter(words, lambda k: F.contains(low, k)))
    short = F.contains(text, F.lit("cc")) | F.contains(text, F.lit("CC")) | F.contains(text, F.lit("Cc")) | F.contains(text, F.lit("cC"))
    return F.when(short & text.rlike(CC_SHORT), F.array_append(plain, F.lit("cc"))).otherwise(plain)


def _detections(text: Column, keywords: Column) -> Column:
    """Distinct (priority, label) of the detections in an unwrapped text that lie in no stronger one."""
    table = F.from_json(
        F.lit(json.dumps([vars(r) for r in rules()])),
        "array<struct<label string, priority int, keyword string, pattern string>>",
    )

    def spans(rule: Column) -> Column:
        def row(start: Column, end: Column, _: Column) -> Column:
            return F.struct(
                start.cast("int").alias("start"), end.cast("int").alias("end"),
                rule["priority"].alias("priority"), rule["label"].alias("label"),
            )

        return match_spans(text, F.concat(F.lit("(?i)"), rule["pattern"]), lambda _: F.lit(True), row)

    def strongest(found: Column) -> Column:
        """One sweep in the order of starts, longer and stronger ones first, so that what holds a detection
        comes before it. Each priority needs only the farthest end so far and where that detection began."""
        ordered = F.array_sort(F.transform(found, lambda d: F.struct(d["start"].alias("start"), (-d["end"]).alias("end"), (-d["priority"]).alias("priority"), d["label"].alias("label"))))

        def top(priority: Column, end: Column, start: Column) -> Column:
            return F.struct(priority.cast("int").alias("priority"), end.cast("int").alias("end"), start.cast("int").alias("start"))

        def step(state: Column, d: Column) -> Column:
            end, priority = -d["end"], -d["priority"]

            def beats(t: Column) -> Column:
                longer = (t["end"] > end) | ((t["end"] == end) & (t["start"] < d["start"]))
                return ((t["priority"] > priority) & (t["end"] >= end)) | ((t["priority"] == priority) & longer)

            further = F.transform(state["tops"], lambda t: F.when((t["priority"] == priority) & (end > t["end"]), top(priority, end, d["start"])).otherwise(t))
            own = F.array(F.struct(priority.alias("priority"), d["label"].alias("label")))
            kept = F.when(F.exists(state["tops"], beats), state["kept"]).otherwise(F.array_union(state["kept"], own))
            return F.struct(further.alias("tops"), kept.alias("kept"))

        levels = sorted({r.priority for r in rules()})
        tops = F.array(*(top(F.lit(level), F.lit(-1), F.lit(-1)) for level in levels))
        nothing = F.struct(tops.alias("tops"), F.array().cast("array<struct<priority int, label string>>").alias("kept"))
        return F.aggregate(ordered, nothing, step, lambda state: state["kept"])

    tried = F.filter(table, lambda r: F.array_contains(keywords, r["keyword"]))
    return let(F.flatten(F.transform(tried, spans)), strongest)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append word count, places of the exact phrases, ``base_labels``, ``labels`` and a ``score``.

    ``n_base`` counts all places of ``PHRASES`` and ``first_word`` and ``last_word`` are their smallest
    and largest start, in words from 0 (null without one). ``labels`` adds what the signature rules
    find. ``score`` is 1 with an exact phrase, else the strongest rule's priority out of 40, else 0.
    A null text counts as empty. Columns of the input with these names are replaced.
    """
    text = text_or_empty(text_col)
    # The condition keeps the costly parts off documents without any keyword.
    out = docs.withColumn("n_words", _n_words(text)).withColumn("_keywords", _keywords(text))
    gated = F.size("_keywords") > 0

    def places(phrase: str, label: str) -> Column:
        def found(gaps: Column) -> Column:
            return F.struct(
                (F.size(gaps) - 1).cast("long").alias("n"),
                _n_words(gaps[0]).alias("first"),
                (F.col("n_words") - _n_words(F.element_at(gaps, -1)) - len(phrase.split())).alias("last"),
                F.lit(label).alias("label"),
            )

        return let(F.split(text, _phrase(phrase), -1), found)

    hits = F.filter(F.array(*(places(p, label) for p, label in PHRASES.items())), lambda x: x["n"] > 0)
    out = out.withColumn("_base", F.when(gated, hits)).withColumn(
        "_rules", F.when(gated, let(_unwrapped(text), lambda t: _detections(t, F.col("_keywords"))))
    )
    empty = F.array().cast("array<string>")
    base = F.coalesce(F.transform("_base", lambda x: x["label"]), empty)
    more = F.coalesce(F.transform("_rules", lambda x: x["label"]), empty)
    strongest = F.coalesce(F.array_max(F.transform("_rules", lambda x: x["priority"])), F.lit(0)) / 40.0
    return out.withColumns(
        {
            "n_base": F.coalesce(F.aggregate("_base", F.lit(0).cast("long"), lambda n, x: n + x["n"]), F.lit(0)).cast("long"),
            "first_word": F.array_min(F.transform("_base", lambda x: x["first"])),
            "last_word": F.array_max(F.transform("_base", lambda x: x["last"])),
            "base_labels": F.array_join(F.array_sort(F.array_distinct(base)), ","),
            "labels": F.array_join(F.array_sort(F.array_union(base, more)), ","),
            "score": F.when(F.size(base) > 0, 1.0).otherwise(strongest.cast("double")),
        }
    ).drop("_keywords", "_base", "_rules")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels and phrase positions of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return scan_licenses(docs).select("doc_id", *columns)
