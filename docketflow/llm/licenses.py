"""Find licence statements in texts with ordered signature rules.

A rule is a regular expression with a label, a priority and a keyword.  A text is first searched for
the few keywords; only rules whose keyword it holds run.  Where detections overlap, one that lies
inside another, or has a lower priority than one it overlaps, is dropped: "GPL version 3 or later"
is one detection, not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Between two words: anything but ASCII letters, digits and characters beyond ASCII.
GAP = r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
WORD_START, WORD_END = r"(?<![0-9a-z\x80-\U0010ffff])", r"(?![0-9a-z\x80-\U0010ffff])"
_TO_LOWER = {c: c + 32 for c in range(65, 91)}

#: Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Versioned licences: label, keyword, names (words), versions.
VERSIONED = [
    ("gpl", "general public", "gnu general public licen[cs]e", "1 2 3"),
    ("gpl", "gpl", "gpl|gnu gpl", "1 2 3"),
    ("lgpl", "lesser general", "gnu lesser general public licen[cs]e|lesser general public licen[cs]e", "2.1 3"),
    ("lgpl", "library general", "gnu library general public licen[cs]e", "2"),
    ("lgpl", "lgpl", "lgpl", "2 2.1 3"),
    ("agpl", "affero", "gnu affero general public licen[cs]e|affero general public licen[cs]e", "1 3"),
    ("agpl", "agpl", "agpl", "1 3"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache", "apache software licen[cs]e|apache licen[cs]e|apache", "1.0 1.1 2.0 2"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("cddl", "common development", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("eupl", "european union public", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("osl", "open software licen", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", "artistic licen[cs]e|perl artistic licen[cs]e", "1.0 2.0"),
    ("ofl", "open font", "sil open font licen[cs]e|open font licen[cs]e", "1.0 1.1"),
    ("boost", "boost", "boost software licen[cs]e", "1.0"),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("odbl", "open database", "open database licen[cs]e", "1.0"),
]
#: Creative Commons conditions, and the words that spell them out.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
#: Statements without versions: label, keyword, words.
STATEMENTS = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "mit licen", "(?:the )?mit licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("isc", "isc licen", "isc licen[cs]e"),
    ("isc", "permission to use", "permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("bsd", "bsd licen", "(?:new |modified |simplified |revised |original )?bsd licen[cs]e"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("bsd", "clause", "[0234] clause bsd|bsd [0234] clause"),
    ("apache", "under the apache", "licen[cs]ed under the apache licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("proprietary", "proprietary and confidential", "proprietary and confidential"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: re.Pattern
    priority: int


def _words_pattern(words: str) -> re.Pattern:
    """A pattern for words in a row, whatever separates them."""
    optional = words.replace(" ?", "\0")
    return re.compile(WORD_START + "(?:" + optional.replace(" ", GAP).replace("\0", f"(?:{GAP})?") + ")" + WORD_END)


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, highest priority first: named versions, then bare names and statements."""
    rules = []
    for label, keyword, names, versions in VERSIONED:
        for name in names.split("|"):
            rules.append(Rule(label, keyword, _words_pattern(name), 1))
            for version in versions.split():
                number = version.replace(".", " ")
                for ending, suffix in (("", ""), ("-or-later", " or(?: \\(?at your option\\)?)? (?:any )?later(?: version)?"), ("-only", " only")):
                    words = f"{name} (?:version |v ?)?{number}{suffix}"
                    rules.append(Rule(f"{label}-{version}{ending}", keyword, _words_pattern(words), 3 if ending else 2))
    for code, spelled in CREATIVE_COMMONS.items():
        short = code.replace("-", " ")
        rules.append(Rule(f"cc-{code}", "cc", _words_pattern(f"cc {short}"), 1))
        rules.append(Rule(f"cc-{code}", "creative commons", _words_pattern(f"creative commons {spelled}"), 1))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            rules.append(Rule(f"cc-{code}-{version}", "cc", _words_pattern(f"cc {short} {number}"), 2))
            words = f"creative commons {spelled} {number}"
            rules.append(Rule(f"cc-{code}-{version}", "creative commons", _words_pattern(words), 2))
    rules += [Rule(label, keyword, _words_pattern(words), 1) for label, keyword, words in STATEMENTS]
    return tuple(sorted(rules, key=lambda r: -r.priority))


@lru_cache(maxsize=1)
def _phrase_rules() -> tuple[tuple[str, str, re.Pattern], ...]:
    return tuple((label, phrase.split()[0], _words_pattern(phrase)) for phrase, label in PHRASES.items())


def detections(lowered: str) -> list[tuple[int, int, str]]:
    """Non-overlapping (start, end, label) of a lower-cased text, in order.

    Higher priority wins an overlap, then the longer match, then the earlier one.
    """
    flat = re.sub(GAP, " ", lowered)  # keywords are words with single spaces
    present = {k: k in flat for k in {r.keyword for r in signature_rules()}}
    found = [
        (-rule.priority, m.start() - m.end(), m.start(), m.end(), rule.label)
        for rule in signature_rules()
        if present[rule.keyword]
        for m in rule.pattern.finditer(lowered)
    ]
    kept, taken = [], bytearray(len(lowered))
    for _, _, start, end, label in sorted(found):
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            kept.append((start, end, label))
    return sorted(kept)


def word_starts(lowered: str) -> np.ndarray:
    """Where the words of a lower-cased text start, in code points."""
    code = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = (code >= 0x80) | ((code >= 0x61) & (code <= 0x7A)) | ((code >= 0x30) & (code <= 0x39))
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def scan(text: str | None) -> tuple[int, list[int], set[str], list[tuple[int, int, str]]]:
    """Words of a text, the word positions where a phrase starts, the phrases' labels, and all detections."""
    text = text or ""
    lowered = text.lower() if text.isascii() else text.translate(_TO_LOWER)
    places, labels = [], set()
    for label, keyword, pattern in _phrase_rules():
        if keyword in lowered:
            found = [match.start() for match in pattern.finditer(lowered)]
            places += found
            labels |= {label} if found else set()
    words = word_starts(lowered)
    return len(words), np.searchsorted(words, sorted(places)).tolist(), labels, detections(lowered)


_SCHEMA = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels string, labels string, "
    "score double, detections array<struct<start:long,end:long,label:string>>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan the whole ``text`` of every document for licence statements.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_phrases`` (places of the fixed
    phrases), ``first_word`` and ``last_word`` (their first and last start, counted in words from 0,
    null without any), ``phrase_labels`` and ``labels`` (distinct, sorted, comma-joined; the latter
    with the rules' labels too), ``score`` (0 without a detection, nearer to 1 the more of the
    text's words belong to detections) and ``detections`` (code points).  Null texts count as empty,
    repeated rows are scanned each, other columns are ignored, and an empty table gives an empty result.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(_SCHEMA).fields])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, starts, labels, found = scan(text.as_py())
                covered = sum(e - s for s, e, _ in found) / max(1, len(text.as_py() or ""))
                rows.append({
                    "n_words": words,
                    "n_phrases": len(starts),
                    "first_word": min(starts, default=None),
                    "last_word": max(starts, default=None),
                    "phrase_labels": ",".join(sorted(labels)),
                    "labels": ",".join(sorted(labels | {label for *_, label in found})),
                    "score": 0.5 + min(0.5, covered) if found or starts else 0.0,
                    "detections": [{"start": s, "end": e, "label": label} for s, e, label in found],
                })
            detection = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])
            types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(detection)]
            names = schema.names[1:]
            columns = [pa.array([r[n] for r in rows], kind) for n, kind in zip(names, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.select("doc_id", F.col("text")).mapInArrow(scanned, schema)
