"""License and rights notices in documents: exact phrases, and known short notices with a few errors.

A notice with at most k errors keeps at least one of any k + 1 pieces intact.
So each notice is cut into k + 1 exact seeds; texts with none of them are done,
and where one is found the ``regex`` library matches the whole notice there with
bounded errors.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Label by exact phrase.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label by short notice, lower-case words with single blanks.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "under the mit license": "mit",
    "under mit license": "mit",
    "under the bsd license": "bsd",
    "under bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "clause bsd license": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "under a cc by license": "cc-by",
    "under the cc by license": "cc-by",
    "all rights reserved": "reserved",
} | {
    # Names that differ by a letter stand together, so that each text gets the nearest one.
    f"{verb} under {name}": label for verb in ("licensed", "released") for name, label in {
        "cc by": "cc-by", "the mpl": "mpl", "the epl": "epl", "the gpl": "gpl", "the lgpl": "lgpl", "the agpl": "agpl",
        "the gnu gpl": "gpl", "the gnu lgpl": "lgpl", "the gnu agpl": "agpl"}.items()
}
#: Short names that differ from other licenses' by a letter: edits are allowed around them, not in them.
EXACT_NAMES = {"mit", "bsd", "mpl", "epl", "gpl", "lgpl", "agpl"}
#: Every byte of a UTF-8 text that is no ASCII digit, a-z or part of a longer character parts words.
NOT_IN_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
         "spans array<struct<label: string, first_word: long, last_word: long, errors: int>>")


class Notice(NamedTuple):
    """A notice to search for with at most ``errors`` edits."""

    text: str
    label: str
    errors: int
    seeds: list[str]
    pattern: regex.Pattern


def seeds_of(text: str, errors: int) -> list[str]:
    """``errors + 1`` pieces that make up the text; any edit damages one at most."""
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4)
def compiled(notices: tuple[tuple[str, str], ...], chars_per_error: int) -> list[Notice]:
    """Search forms of the notices, allowing one edit for every ``chars_per_error`` characters."""
    out = []
    for text, label in notices:
        errors = len(text) // chars_per_error
        pattern = regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}")
        out.append(Notice(text, label, errors, seeds_of(text, errors), pattern))
    return out


def fuzzy_spans(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """``(start, end, edits)`` of the places in ``text`` that match the notice, each once."""
    reach, windows, offset = len(notice.text) + notice.errors, [], 0
    for seed in notice.seeds:
        at = text.find(seed)
        while at >= 0:
            windows.append((max(0, at - offset - notice.errors), at - offset + reach))
            at = text.find(seed, at + 1)
        offset += len(seed)
    spans: list[tuple[int, int, int]] = []
    done = -1
    for start, end in sorted(windows):
        start = max(start, done)
        while start < end and (m := notice.pattern.search(text, start, min(end, len(text)))):
            spans.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            start = done = m.end()
    return spans


def nearest(spans: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """The ``(start, end, edits, label)`` left without those that mostly share their place with a nearer match of another label."""
    ordered = sorted(spans)
    starts, longest = [s[0] for s in ordered], max((end - start for start, end, *_ in spans), default=0)

    def beaten(start: int, end: int, errors: int, label: str) -> bool:
        around = ordered[bisect_left(starts, start - longest) : bisect_left(starts, end)] if errors else ()
        return any(e < errors and other != label and 2 * (min(end, b) - max(start, a)) > min(end - start, b - a)
                   for a, b, e, other in around)

    return [s for s in spans if not beaten(*s)]


def scan_text(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> tuple:
    """The columns of ``FOUND`` for one text."""
    words = (text or "").encode().lower().translate(NOT_IN_WORDS).split()
    plain = b" ".join(words).decode()
    padded = f" {plain} "
    begins = list(accumulate((len(w) + 1 for w in plain.split(" ")), initial=0))
    word_at = lambda position: bisect_right(begins, position) - 1
    starts, base = [], set()
    for phrase, label in phrases.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            starts.append(word_at(at))
            base.add(label)
            at = padded.find(f" {phrase} ", at + 1)
    matches, best = [], 1.0 if starts else 0.0
    for notice in notices:
        if any(seed in plain for seed in notice.seeds):
            names = EXACT_NAMES.intersection(notice.text.split())
            for start, end, errors in fuzzy_spans(plain, notice):
                if names and not names.issubset(plain[begins[word_at(start)] : begins[word_at(end - 1) + 1]].split()):
                    continue
                matches.append((start, end, errors, notice.label))
                best = max(best, 1 - errors / len(notice.text))
    spans = [(label, word_at(start), word_at(end - 1), errors) for start, end, errors, label in nearest(matches)]
    labels = base | {s[0] for s in spans}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), best, spans)


def scan_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 chars_per_error: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Notices found in every text, one row per input row.

    A-Z are lower-cased; words are runs of ASCII letters, digits and non-ASCII
    characters, and anything between two words counts as one blank.  ``n_base``
    is the number of places where a phrase's words stand one after the other,
    ``first_word`` and ``last_word`` the first and last such place (words from
    0, null without one).  ``spans`` holds the notices matched with at most one
    edit per ``chars_per_error`` characters, none of them in a short license name; where notices of several labels match the
    same words, those with the fewest edits count.  ``labels`` joins the labels of
    both.  ``score`` is the best match, 1 for an exact one and 0 for none.
    A null or empty text has no words and no labels; an empty table gives no rows.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    listed = tuple(notices.items())
    names = [c.split()[0] for c in FOUND.split(", ")[:8]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms = compiled(listed, chars_per_error)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.struct(
            [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]))]
        for batch in batches:
            found = [scan_text(text.as_py(), phrases, forms) for text in batch.column(1)]
            columns = list(zip(*found)) or [()] * 8
            as_rows = [[dict(zip(("label", "first_word", "last_word", "errors"), s)) for s in spans] for spans in columns[7]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip((*columns[:7], as_rows), kinds))], ["id", *names])

    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_column)
