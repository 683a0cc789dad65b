"""Secrets in texts: known forms, and strings whose characters look random.

A window slides over every long string of a character class.  Its Shannon
entropy follows from the counts of its characters, of which each step changes
two.  Windows above the class's limit are secrets.  Matches of the allow-list
are cut out first, and what remains beside them is judged by itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakestrata.llm.common import map_texts

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Least lengths of an assigned value, an access key and a hex string.
LEAST_VALUE, LEAST_ACCESS_KEY, LEAST_HEX = 6, 20, 24
#: Order of the kinds that start at the same place.
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``characters`` (a bracket expression) are secrets where
    ``window`` characters in a row have at least ``bits`` of entropy each."""

    characters: str
    window: int
    bits: float


#: 24 random hex digits have about 3.5 bits each and long words of prose under
#: 3.9; 24 random letters and digits have about 4.3.
CLASSES = (CharacterClass("[0-9A-Fa-f]", 24, 3.0), CharacterClass("[A-Za-z0-9+/_-]", 24, 4.0))
#: Random-looking strings that are no secrets: alphabets and digit rows,
#: identifiers with the dashes of a UUID, marks of samples, links, and words
#: joined by hyphens, slashes or capitals.  Links and words are told by runs of
#: small letters, which random strings hardly have several of in a row.
ALLOWED = (
    r"(?i)abcdefgh|0123456789",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|x{8,}",
    r"^//|(?:/[a-z]+){2,}/",
    r"(?:[A-Z_/-][a-z]{3,}+){3,}+|(?:[A-Z_/-][a-z]{2,}+){5,}+",
)
#: Characters that must remain beside an allowed string that no ``-``, ``_`` or
#: ``/`` sets off: sample keys in manuals hold such a string among random ones.
LEAST_REST = 32
#: Every string of a class lies in a run of these characters.
_RUN = bytes(ord("x") if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_-") else ord(" ") for b in range(256))
_LONG_RUN = re.compile(rb"x{24,}")


def allow_list(allowed: Sequence[str]) -> re.Pattern | None:
    """One pattern for all; ``(?i)`` in front holds for its own entry only."""
    entries = [f"(?i:{a.removeprefix('(?i)')})" if a.startswith("(?i)") else f"(?:{a})" for a in allowed]
    return re.compile("|".join(entries)) if entries else None


def entropy_spans(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The merged windows of ``text`` with at least ``bits`` of entropy per
    character."""
    if len(text) < window:
        return []
    weight = [0.0] + [n * log2(n) for n in range(1, window + 2)]
    limit = (log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total = 0.0
    spans: list[tuple[int, int]] = []
    for end, new in enumerate(text, 1):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += weight[n + 1] - weight[n]
        if end > window:
            old = text[end - window - 1]
            n = counts[old]
            counts[old] = n - 1
            total += weight[n - 1] - weight[n]
        if end >= window and total <= limit:
            start = end - window
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((start, end))
    return spans


def _judged_parts(string: str, start: int, end: int, excused: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What remains of a part of ``string`` without the ``excused`` places, but
    for short rests that belong to an excused string."""

    def set_off(at: int) -> bool:
        return any(c in "-_/" for c in string[at - 1 : at + 1])

    at, cut = start, False
    k = bisect_right(excused, start, key=lambda place: place[1])
    while at < end:
        more = k < len(excused) and excused[k][0] < end
        stop = excused[k][0] if more else end
        if stop - at >= LEAST_REST or stop > at and (not cut or set_off(at)) and (not more or set_off(stop)):
            yield at, stop
        if not more:
            return
        at, cut, k = excused[k][1], True, k + 1


def _without_inner(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """All but the entropy spans that lie within another secret."""
    kept, reached = [], -1
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2], KINDS.index(s[0]))):
        if kind != "entropy" or end > reached:
            kept.append((kind, start, end))
        reached = max(reached, end)
    return kept


def find_secrets(
    text: str, classes: Sequence[CharacterClass] = CLASSES, allowed: re.Pattern | None = None
) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret, by start and kind.

    Entropy spans that lie within another secret are left out.
    """
    found: list[tuple[str, int, int]] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS_KEY]
    # one byte for each character, so places stay the same
    runs = text.encode("latin-1", "replace").translate(_RUN)
    if b"x" * 24 in runs:
        for run in _LONG_RUN.finditer(runs):
            start, string = run.start(), text[run.start() : run.end()]
            found += [
                ("hex", start + m.start(), start + m.end())
                for m in HEX.finditer(string)
                if m.end() - m.start() >= LEAST_HEX
            ]
            excused = [m.span() for m in allowed.finditer(string)] if allowed else []
            for kind in classes:
                for part in re.finditer(f"{kind.characters}{{{kind.window},}}", string):
                    for a, b in _judged_parts(string, *part.span(), excused):
                        spans = entropy_spans(string[a:b], kind.window, kind.bits)
                        found += [("entropy", start + a + x, start + a + y) for x, y in spans]
    return sorted(_without_inner(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The secrets of every whole text.

    Returns the id and ``secrets``, an array of kind, start and end in
    characters, for each input row.  Null and empty texts have none.  Repeated
    rows and null ids are kept; other columns are ignored.  Character classes
    must consist of letters, digits and ``+/_-`` and their windows span at
    least 24 characters.
    """
    if any(c.window < 24 for c in classes):
        raise ValueError("windows must span at least 24 characters")
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])

    def start():
        suppress = allow_list(allowed)

        def rows(texts: list[str]) -> list:
            return [[[dict(kind=k, start=a, end=b) for k, a, b in find_secrets(t, classes, suppress)] for t in texts]]

        return rows

    return map_texts(docs, start, [StructField("secrets", ArrayType(span))], id_col, text_col)


def redact(text: str, secrets: Sequence[tuple[str, int, int]], mark: str) -> str:
    """The text with ``mark`` in place of each run of overlapping secrets."""
    parts, end = [], 0
    for _, start, stop in secrets:
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redact_secrets(docs: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and its text ``redacted``: free of all that
    ``scan_secrets`` finds with its default settings.  Null becomes ""."""

    def start():
        allowed = allow_list(ALLOWED)
        return lambda texts: [[redact(t, find_secrets(t, CLASSES, allowed), mark) for t in texts]]

    return map_texts(docs, start, [StructField("redacted", StringType())], id_col, text_col)
