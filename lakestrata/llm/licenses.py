"""License notices in texts, also misspelled ones.

A notice with up to k edits still holds one of any k + 1 pieces of it
unchanged.  These pieces are searched exactly, all at once; around each find,
bounded-error matching decides whether the notice is there and with how many
edits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lakestrata.llm.common import map_texts


@dataclass(frozen=True)
class Notice:
    """Words of a license notice (lower case, one space between them), the
    edits at which it still counts, and the letters that it must begin with
    all the same."""

    label: str
    words: str
    edits: int = 0
    begins: str = ""


#: Short notices that name a license.
PHRASES = (
    Notice("gpl", "gnu general public license", 3, "gnu"),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1, "mit"),
)
#: Further notices and the opening words of license texts.
NOTICES = PHRASES + (
    Notice("agpl", "gnu affero general public license", 3, "gnu"),
    Notice("lgpl", "gnu lesser general public license", 3, "gnu"),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd 3 clause license", 2, "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("unlicense", "free and unencumbered software released into the public domain", 6),
)

#: ASCII capitals become small; other ASCII than letters and digits becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def _merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted stretches without the overlaps."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


class NoticeSearch:
    """Finds notices in a text of words with one space around each."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [
            regex.compile(f"(?e)(?<= ){n.begins}(?:{regex.escape(n.words[len(n.begins):], special_only=True)}){{e<={n.edits}}}(?= )")
            for n in notices
        ]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            text, parts = f" {notice.words} " if not notice.edits else notice.words, notice.edits + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, a - (not notice.edits)))
        self.seeds = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.seeds.add_word(piece, (len(piece), owners))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Notice number, start, end and edits of every notice in ``text``,
        which starts and ends with a space; those of one notice don't overlap."""
        near: dict[int, list[tuple[int, int]]] = {}
        for end, (length, owners) in self.seeds.iter(text):
            for k, offset in owners:
                notice = self.notices[k]
                start = end + 1 - length - offset
                near.setdefault(k, []).append((start - notice.edits - 1, start + len(notice.words) + notice.edits + 1))
        found = []
        for k, places in near.items():
            edits = self.notices[k].edits
            words = f" {self.notices[k].words} "
            for start, end in _merged(places):
                at, end = max(0, start), min(end, len(text))
                while at < end:
                    exact = text.find(words, at, end)
                    # misspelled ones stand between the exact ones
                    for m in self.patterns[k].finditer(text, at, end if exact < 0 else exact + 1) if edits else ():
                        found.append((k, *m.span(), sum(m.fuzzy_counts)))
                    if exact < 0:
                        break
                    at = exact + len(words) - 1
                    found.append((k, exact + 1, at, 0))
        return sorted(found, key=lambda f: (f[1], f[0]))


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The license notices of every whole text.

    Words are runs of ASCII letters, ASCII digits and other characters beyond
    ASCII, compared in lower case.  Returns the id, ``n_words`` and
    ``notices``: label, words, first and last word (from 0) and edits of each
    notice found.  Null and empty texts have no words and no notices.  Repeated rows
    and null ids are kept; other columns are ignored.
    """
    found_type = StructType(
        [
            StructField("label", StringType()),
            StructField("words", StringType()),
            StructField("first_word", LongType()),
            StructField("last_word", LongType()),
            StructField("edits", IntegerType()),
        ]
    )

    def start():
        search = NoticeSearch(notices)

        def one(text: str) -> tuple[int, list[dict]]:
            words = text.encode().translate(_WORD_BYTES).split()
            line = f" {b' '.join(words).decode()} "
            found, word, seen = [], -1, 0
            for k, a, b, edits in search.find(line):
                word, seen = word + line.count(" ", seen, a), a
                last = word + line.count(" ", a, b)
                found.append(dict(label=notices[k].label, words=notices[k].words, first_word=word, last_word=last, edits=edits))
            return len(words), found

        return lambda texts: [list(column) for column in zip(*map(one, texts))]

    fields = [StructField("n_words", LongType()), StructField("notices", ArrayType(found_type))]
    return map_texts(docs, start, fields, id_col, text_col)
