"""License notices in texts, misspelt ones included.

A notice of which at most k letters are wrong, cut into k + 1 parts, has at
least one part without an error.  One automaton finds the parts of all notices
in a single pass over the text; around each hit the regex library looks for
the whole notice with a bounded number of errors.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table


class Notice(NamedTuple):
    label: str
    words: str
    errors: int = 0  # letters inserted, removed or changed


#: Phrases that count only as they stand.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: Short notices searched with errors.
NOTICES = (
    Notice("apache", "licensed under the apache license", 3),
    Notice("apache", "apache license version 2 0", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "released under the mit license", 3),
    Notice("mit", "permission is hereby granted free of charge to any person", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "dedicated to the public domain", 2),
    Notice("reserved", "all rights reserved", 1),
)

_LETTERS = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: ASCII letters lower-cased; ASCII characters other than letters and digits
#: become spaces.  The bytes of all other characters stay.
FOLD = bytes(b if b in _LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

MATCH = "label string, first_word long, words long, errors int, similarity double"


class NoticeSearch:
    def __init__(self, notices: tuple[Notice, ...]):
        self.automaton = ahocorasick.Automaton()
        self.patterns = []
        parts: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            size, count = len(notice.words), notice.errors + 1
            cuts = [size * i // count for i in range(count + 1)]
            for start, stop in zip(cuts, cuts[1:]):
                parts.setdefault(notice.words[start:stop], []).append((number, start))
            fuzzy = f"(?b)(?<![^ ])(?:{notice.words}){{e<={notice.errors}}}(?![^ ])"
            self.patterns.append((notice, regex.compile(fuzzy if notice.errors else rf"(?<![^ ]){notice.words}(?![^ ])")))
        for part, places in parts.items():
            self.automaton.add_word(part, (len(part), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and every match: its label, first word, number
        of words, errors, and the share of its letters that are right."""
        words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
        line = b" ".join(words).decode("latin-1")
        found: dict[tuple[int, int, int], int] = {}
        searched: dict[int, int] = {}
        for last, (length, places) in self.automaton.iter(line) if line else ():
            for number, offset in places:
                notice, pattern = self.patterns[number]
                start = last + 1 - length - offset - notice.errors
                stop = start + len(notice.words) + 2 * notice.errors
                # Behind a match of the notice, look only where another one fits.
                start = max(0, start, searched.get(number, 0))
                if stop - start < len(notice.words) - notice.errors:
                    continue
                match = pattern.search(line, start, stop + 1)
                if match:
                    found[number, match.start(), match.end()] = sum(match.fuzzy_counts)
                    searched[number] = match.end()
        if not found:
            return len(words), []
        starts = list(accumulate((len(word) + 1 for word in words), initial=0))
        matches = []
        for (number, start, stop), errors in sorted(found.items()):
            notice, first = self.patterns[number][0], bisect_right(starts, start) - 1
            # A match may begin or end with a space, which counts as one more word.
            size = bisect_right(starts, stop) - bisect_right(starts, start) + 1
            matches.append((notice.label, first, size, errors, 1 - errors / len(notice.words)))
        return len(words), matches


def find_notices(documents: DataFrame, notices: tuple[Notice, ...], keep: list[str]) -> DataFrame:
    """The columns of keep, n_words, and matches: an array of the notices found
    (label, first_word counted from 0, words, errors, similarity).

    Words are runs of ASCII letters and digits and all other non-ASCII
    characters; case of A-Z does not count.  The whole text is searched.  NULL
    and empty texts have no words.  Overlapping matches of different notices
    are all kept.
    """
    columns = [c for c in documents.columns if c in keep]
    kept = documents.select(*columns)
    schema = documents.sparkSession.createDataFrame([], f"n_words long, matches array<struct<{MATCH}>>").schema
    schema = type(schema)([*kept.schema.fields, *schema.fields])
    match = pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())]
    )
    names = [field.name for field in match]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            found = [search.find(t.as_py()) for t in batch.column("_text")]
            matches = pa.array([[dict(zip(names, m)) for m in ms] for _, ms in found], pa.list_(match))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array([n for n, _ in found], pa.int64()), matches],
                [*columns, "n_words", "matches"],
            )

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, and where the exact phrases stand.

    score is the similarity of the best match, 0 without any.
    """
    tagged = tuple(n._replace(label=f"={n.label}") for n in PHRASES) + NOTICES
    found = find_notices(table(spark, folder, "documents"), tagged, ["doc_id"])
    exact = "filter(matches, m -> startswith(m.label, '='))"
    labels = "array_join(array_sort(array_distinct(transform({}, m -> ltrim('=', m.label)))), ',')"
    return found.selectExpr(
        "doc_id",
        "n_words",
        f"CAST(size({exact}) AS long) AS n_base",
        f"array_min({exact}.first_word) AS first_word",
        f"array_max({exact}.first_word) AS last_word",
        f"{labels.format(exact)} AS base_labels",
        f"{labels.format('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )
