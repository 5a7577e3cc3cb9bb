"""License scan: find short license notices in texts, misspelled ones included.

Texts are reduced to lower-case words. Every notice is cut into one piece
more than the edits it may have; a piece that stands in the text unchanged is
the seed of a candidate, and a bounded-error regular expression verifies the
notice around it and reports the span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, utf8_texts

# Phrases whose every exact occurrence counts, with their license.
EXACT_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices that are also searched with edits, with their license.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software": "isc",
    "cc by sa": "cc-by-sa",
}
# Characters of a notice for each edit that it may have.
CHARS_PER_EDIT = 10
# ASCII letters to lower case, other ASCII characters but digits to spaces.
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class Scanner:
    def __init__(self, notices: tuple[tuple[str, str], ...], exact: tuple[tuple[str, str], ...]):
        self.exact = [(f" {phrase} ".encode(), label) for phrase, label in exact]
        self.notices = []
        seeds: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (phrase, label) in enumerate(notices):
            edits = len(phrase) // CHARS_PER_EDIT
            pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase)}){{e<={edits}}}(?= )")
            self.notices.append((phrase, label, edits, pattern))
            for i in range(edits + 1):
                first, end = i * len(phrase) // (edits + 1), (i + 1) * len(phrase) // (edits + 1)
                seeds[phrase[first:end]].append((number, first))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """(number of words, matches by first word)."""
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        found = []
        for phrase, label in self.exact:
            at = line.find(phrase)
            while at >= 0:
                found.append((line.count(b" ", 0, at), phrase.count(b" ") - 1, label, 0, 1.0, True))
                at = line.find(phrase, at + 1)
        # One character per byte keeps positions; the notices are ASCII.
        line_text = line.decode("latin-1")
        seen = set()
        for last, (size, places) in self.seeds.iter(line_text):
            for number, offset in places:
                phrase, label, edits, pattern = self.notices[number]
                start = last - size + 1 - offset
                match = pattern.search(line_text, max(0, start - edits - 1),
                                       start + len(phrase) + edits + 1)
                if match and (number, match.start()) not in seen:
                    seen.add((number, match.start()))
                    errors = sum(match.fuzzy_counts)
                    found.append((line.count(b" ", 0, match.start()) - 1, match[0].count(" ") + 1,
                                  label, errors, 1 - errors / len(phrase), False))
        keys = ("first_word", "n_words", "label", "edits", "score", "exact")
        kept = [match for match in found if match[-1]] + _longest(sorted(match for match in found if not match[-1]))
        return len(words), [dict(zip(keys, match)) for match in sorted(kept)]


def _longest(matches: list[tuple]) -> list[tuple]:
    """Of matches that overlap, the one with the most words: a notice may begin like a shorter one."""
    kept: list[tuple] = []
    for match in matches:
        if not kept or match[0] >= kept[-1][0] + kept[-1][1]:
            kept.append(match)
        elif match[1] > kept[-1][1]:
            kept[-1] = match
    return kept


@lru_cache(maxsize=2)
def _scanner(notices: tuple, exact: tuple) -> Scanner:
    return Scanner(notices, exact)


MATCHES = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int32()), ("label", pa.string()),
                              ("edits", pa.int32()), ("score", pa.float64()), ("exact", pa.bool_())]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, str] | None = None,
                  exact_phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: ``id_col``, ``n_words`` and ``matches``.

    A match has its first word (counted from 0), number of words, license
    label, edits, score (1 less the edits per character) and ``exact``: true
    for the occurrences of ``exact_phrases``, which are all listed, false for
    those of ``notices``, of which the longest stays where some overlap. A null text counts as empty and matches nothing.
    """
    chosen = tuple((NOTICES if notices is None else notices).items())
    exact = tuple((EXACT_PHRASES if exact_phrases is None else exact_phrases).items())
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(chosen, exact)
        for part in text_slices(batches, "_text"):
            counts, matches = zip(*(scanner.scan(text) for text in utf8_texts(part, "_text")))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(matches, MATCHES)],
                names=[id_col, "n_words", "matches"])

    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(
        scan, f"`{id_col}` {id_type}, n_words bigint, matches array<struct<first_word:bigint,"
              "n_words:int,label:string,edits:int,score:double,exact:boolean>>")


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: words, exact phrases with their places and labels, all labels, best score."""
    scanned = scan_licenses(docs)
    exact = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(exact, lambda m: m["first_word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return scanned.select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"),
        "matches")
