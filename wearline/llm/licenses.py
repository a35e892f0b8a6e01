"""Licence statements in documents, by ordered signature rules.

Each rule is a regular expression with a keyword, a priority and a label. A
rule runs only on documents that have its keyword. Where detections overlap, one
that lies inside a detection of the same or a better priority is dropped, so
"GNU Lesser General Public License" is not also reported as the plain licence.

All of it is one expression per document: no row leaves its task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, keyword (lower case), name as written. In a name, a space stands for
# any separators and V for an optional version number.
LICENCES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e V"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e V"),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[cs]e V"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e (?:version |v)?3(?:\.0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e (?:version |v)?2(?:\.0)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e V"),
    ("gpl", "gpl", r"gnu gpl V"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e V"),
    ("apache-2.0", "apache", r"apache licen[cs]e (?:version |v)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v)?1\.1"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e V"),
    ("mit", "mit", r"mit (?:style )?licen[cs]ed?"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|simplified bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|(?:new|modified|revised) bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]e"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e V"),
    ("epl", "eclipse", r"eclipse public licen[cs]e V"),
    ("cddl", "common development", r"common development and distribution licen[cs]e V"),
    ("cpl", "common public", r"common public licen[cs]e V"),
    ("eupl", "european union", r"european union public licen[cs]e V"),
    ("artistic", "artistic", r"artistic licen[cs]e V"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("boost", "boost", r"boost software licen[cs]e V"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what the", r"do what the f\w* you want to public licen[cs]e"),
    ("python", "python", r"python software foundation licen[cs]e V"),
    ("php", "php", r"php licen[cs]e V"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e V"),
    ("odbl", "open database", r"open database licen[cs]e V"),
    ("cc0", "cc0", r"cc0 V"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd V"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa V"),
    ("cc-by-nc", "cc by", r"cc by nc V"),
    ("cc-by-nd", "cc by", r"cc by nd V"),
    ("cc-by-sa", "cc by", r"cc by sa V"),
    ("cc-by", "cc by", r"cc by V"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s V"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike V"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial V"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s V"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike V"),
    ("cc-by", "creative commons", r"creative commons attribution V"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("proprietary", "all rights", r"all rights reserved"),
)

# Short forms, as in "GPLv3" or "MPL-2.0". " ?" stands for separators that may be missing.
SHORT_FORMS = (
    ("agpl", "agpl", r"agpl(?: ?v?3(?:\.0)?)?"),
    ("lgpl", "lgpl", r"lgpl(?: ?v?[23](?:\.[01])?)?"),
    ("gpl-3", "gpl", r"gpl ?v?3(?:\.0)?"),
    ("gpl-2", "gpl", r"gpl ?v?2(?:\.0)?"),
    ("gfdl", "gfdl", r"gfdl(?: ?v?1\.[1-3])?"),
    ("apache-2.0", "apache", r"apache ?v?2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache ?v?1\.1"),
    ("mpl", "mpl", r"mpl ?v?[12]\.[01]"),
    ("epl", "epl", r"epl ?v?[12]\.0"),
    ("cddl", "cddl", r"cddl(?: ?v?1\.[01])?"),
    ("eupl", "eupl", r"eupl(?: ?v?1\.[0-2])?"),
    ("ofl", "ofl", r"ofl ?v?1\.[01]"),
    ("odbl", "odbl", r"odbl(?: ?v?1\.0)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
)
# Identifiers that are ordinary words or names unless an SPDX tag comes first.
TAGGED = (
    ("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("boost", r"bsl 1\.0"), ("artistic", r"artistic [12]\.0"),
    ("python", r"(?:python|psf) 2\.0"), ("php", r"php 3\.01?"), ("openssl", "openssl"), ("postgresql", "postgresql"), ("bsd", "0bsd"),
)

# How a name can stand: priority (lower is better), confidence, words around it.
FORMS = (
    (0, 1.0, r"spdx licen[cs]e identifier {name}"),
    (1, 0.95, r"(?:licen[cs]ed|released|distributed|published|available|covered)(?: \w+)? (?:under|by)(?: the)?(?: terms of)?(?: the)? {name}"),
    (1, 0.9, r"(?:subject to|terms of|conditions of|see|under) the {name}"),
    (2, 0.8, r"{name} (?:applies|terms|text|notice|file|agreement)"),
    (3, 0.7, r"{name}"),
)

# Words are runs of letters, digits and characters beyond ASCII.
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
# Every rule and base phrase has one of these; a space stands for any separators.
ANY_KEYWORD = "(?i)" + (
    "licen[cs]e|cc by|cc0|gnu|bsd|public domain|rights reserved|creative commons|permission|redistribution"
    r"|(?<![a-z])(?:[al]?gpl|gfdl|apache|[me]pl|cddl|eupl|ofl|odbl|wtfpl)(?![a-z]{2})"
).replace(" ", BETWEEN)
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    confidence: float
    pattern: str


def phrase(words: str) -> str:
    """A pattern for words that stand consecutively, in ASCII of any case."""
    version = rf"(?:{BETWEEN}(?:version{BETWEEN}|v)?\d+(?:\.\d+)*)?"
    # A space before V belongs to the version, which may be missing.
    spaced = words.replace(" V", "V").replace(" ?", "\0").replace(" ", BETWEEN)
    return rf"(?i)(?<!{IN_WORD})(?:{spaced.replace(chr(0), f'(?:{BETWEEN})?').replace('V', version)})(?!{IN_WORD})"


def signature_rules() -> list[Rule]:
    named = [
        Rule(label, keyword, priority, confidence, phrase(form.format(name=name)))
        for label, keyword, name in (*LICENCES, *SHORT_FORMS) for priority, confidence, form in FORMS
    ]
    tag = r"spdx licen[cs]e identifier"
    # In "MIT OR Apache-2.0" the tag stands before the first identifier only.
    tagged = [
        Rule(label, "spdx", 0, 1.0, phrase(form.format(name=name)))
        for label, name in TAGGED for form in (tag + " {name}", "(?:or|and) {name}")
    ]
    return named + tagged


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often, or however
    deep inside other lambdas, it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each element and all before it. Every pass doubles how far
    back elements reach, so n elements take n * log(n) steps."""
    def further(a: Column, reach: Column) -> Column:
        return F.when(F.size(a) > reach, F.transform(a, lambda v, i: F.when(
            i >= reach, combine(v, F.get(a, i - reach))
        ).otherwise(v))).otherwise(a)

    return F.aggregate(F.array(*[F.lit(2**k) for k in range(31)]), values, further)


def spans(text: Column, pattern: Column) -> Column:
    """(start, end) of every match, added up from the matches and the text
    between them."""

    def places(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
        steps = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: F.length(p["gap"]) + F.length(p["hit"]))
        return F.zip_with(running(steps, lambda a, b: a + b), hits, lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end")
        ))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda hits: F.when(F.size(hits) > 0, places(hits)).otherwise(empty))


def detections(text: Column, rules: Sequence[Rule] | None = None) -> Column:
    """The licence statements of a text: an array of (start, end, priority,
    label, confidence), by place, without those that a better one contains."""
    rules = signature_rules() if rules is None else rules
    levels = sorted({r.priority for r in rules})
    kinds = "array<struct<label:string,keyword:string,priority:int,confidence:double,pattern:string>>"
    table = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), kinds)
    # Keywords are looked for between single spaces, as patterns allow.
    plain = F.lower(F.regexp_replace(text, BETWEEN, " "))
    keywords = F.array(*[F.lit(k) for k in sorted({r.keyword for r in rules})])
    present = bind(plain, lambda p: F.filter(keywords, lambda k: F.contains(p, k)))
    open_rules = bind(present, lambda words: F.filter(table, lambda r: F.array_contains(words, r["keyword"])))
    found = F.flatten(F.transform(open_rules, lambda r: F.transform(spans(text, r["pattern"]), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), r["priority"].alias("priority"), r["label"].alias("label"),
        r["confidence"].alias("confidence"),
    ))))
    # In order of start, longest first, a detection lies inside an earlier one
    # exactly when that one ends no sooner. ``reach`` has the furthest end so far
    # of each priority or a better one.
    def ends(d: Column) -> Column:
        return F.struct(*[F.when(d["priority"] <= p, -d["back"]).otherwise(-1).alias(f"p{p}") for p in levels])

    def furthest(a: Column, b: Column) -> Column:
        return F.struct(*[F.greatest(a[f"p{p}"], b[f"p{p}"]).alias(f"p{p}") for p in levels])

    def uncovered(ordered: Column) -> Column:
        def outside(reach: Column) -> Column:
            def free(d: Column, i: Column) -> Column:
                before = F.get(reach, i - 1)
                own = F.coalesce(*[F.when(d["priority"] == p, before[f"p{p}"]) for p in levels], F.lit(-1))
                return own < -d["back"]

            return F.filter(ordered, free)

        return bind(running(F.transform(ordered, ends), furthest), outside)

    return F.transform(bind(F.array_sort(found), uncovered), lambda d: F.struct(
        d["start"].alias("start"), (-d["back"]).alias("end"), d["priority"].alias("priority"), d["label"].alias("label"),
        d["confidence"].alias("confidence"),
    ))


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, the phrases of BASE_PHRASES
    (n_base places, first_word and last_word where they start, base_labels),
    labels with those of the rules, score (the best confidence) and detections.

    A null or empty text has no words and no labels, and scores 0. Labels are
    distinct, sorted and joined by commas; null detections mean that a text has
    none of the rules' keywords. Repeated rows are scanned each, and an empty table
    gives no rows.
    """
    base = "(?i)" + "|".join(phrase(p).removeprefix("(?i)") for p in BASE_PHRASES)
    word = F.lit(IN_WORD + "++")

    def words(text: Column) -> Column:
        return F.coalesce(F.regexp_count(text, word), F.lit(0)).cast("long")

    text = F.coalesce("text", F.lit(""))
    gated = F.when(text.rlike(ANY_KEYWORD), text)  # null where no rule can match
    rows = docs.select("doc_id", words(text).alias("n_words"), gated.alias("_text"))
    rows = rows.withColumn("_hits", F.coalesce(F.regexp_extract_all("_text", F.lit(base), F.lit(0)), F.array().cast("array<string>")))
    around = F.split("_text", base, -1)
    some = F.size("_hits") > 0

    def has(words: str) -> Column:
        return F.exists("_hits", lambda hit: hit.rlike(phrase(words)))

    labels = F.array_compact(F.array(*[F.when(has(p), F.lit(label)) for p, label in BASE_PHRASES.items()]))
    found = rows.select(
        "doc_id", "n_words", F.size("_hits").cast("long").alias("n_base"),
        F.when(some, words(F.try_element_at(around, F.lit(1)))).alias("first_word"),
        F.when(some, F.col("n_words") - words(F.try_element_at(around, F.lit(-1))) - words(F.try_element_at("_hits", F.lit(-1)))).alias("last_word"),
        labels.alias("_base"), F.when(F.col("_text").isNotNull(), detections(F.col("_text"))).alias("detections"),
    )
    own = F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", own)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"), "detections",
    )
