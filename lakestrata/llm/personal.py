"""Personal data in texts: known forms, and numbers that look personal.

Mail addresses, network addresses, card numbers and international phone
numbers have a form of their own.  A linear-chain conditional random field
finds others by the shapes of words: it scores each word's shape, those of its
neighbours and the change of label between words, and the best labels of a
whole line are found together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakestrata.llm.common import map_texts
from lakestrata.llm.personal_examples import EXAMPLES

#: Forms of their own, in the order of results; learned kinds follow.
FORMS = ["email", "ip", "card", "phone"]

#: Learned kinds are numbers of at least so many digits.
LEAST_DIGITS = 6

_LOCAL_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters that are labelled together; a longer line is not cut.
_TOGETHER = 1 << 22
#: One byte per character: its class for letters, digits and white space.
_CLASSES = bytes(
    10 if b in (10, 13) else 32 if chr(b).isspace() else 48 if chr(b).isascii() and chr(b).isdigit()
    else 97 if chr(b).islower() else 65 if chr(b).isupper() else max(b, 33)
    for b in range(256)
)
#: Ids of words before those of known shapes: none, nine without a digit, and
#: 28 by their number of digits and what else they hold: nothing, marks, one
#: run of letters or several.
_NONE, _PLAIN, _NUMBERS, _KNOWN = 0, 1, 10, 38


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # from each @ outward, as a search from the left reads long runs again
    end = 0
    at = text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > end and _LOCAL_CHARACTER.match(text, start - 1):
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def find_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of all data with a form of their own,
    by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


class Words(NamedTuple):
    """The words of a text between white space."""

    starts: np.ndarray
    ends: np.ndarray
    #: Whether each word is the first of its line.
    first: np.ndarray
    #: What is known of a word without its exact shape.
    rough: np.ndarray
    #: Places and shapes of the words with digits.
    numbers: np.ndarray
    shapes: list[bytes]


def read_words(text: str) -> Words:
    """The shape of a word with digits has ``d`` for each, one letter for each
    run of letters of one case, and a first 0 as such; marks around it are
    left out."""
    raw = text.encode("latin-1", "replace")
    data = raw.translate(_CLASSES)
    codes = np.frombuffer(b" " + data + b"  ", np.uint8)
    edges = np.flatnonzero(np.diff((codes > 32).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    line = np.searchsorted(np.flatnonzero(codes == 10), starts + 1)
    letter = np.zeros(256, np.int8)
    letter[97], letter[65] = 1, 2
    rough = _PLAIN + 3 * letter[codes[starts + 1]] + letter[codes[starts + 2]]
    numbers = np.unique(np.searchsorted(starts, np.flatnonzero(codes == 48) - 1, "right") - 1)
    shapes = []
    for i, start, end in zip(numbers.tolist(), starts[numbers].tolist(), ends[numbers].tolist()):
        core = re.search(rb"[aA0](?:.*[aA0])?", data[start:end], re.DOTALL)
        shape = re.sub(rb"a+|A+", lambda run: run[0][:1], core[0]).replace(b"0", b"d")
        count = shape.count(b"d")
        letters = shape.count(b"a") + shape.count(b"A")
        other = 1 + min(2, letters) if letters else int(count < len(shape))
        rough[i] = _NUMBERS + 4 * min(6, count // 2) + other
        shapes.append(b"0" + shape[1:] if raw[start + core.start()] == 48 else shape)
    return Words(starts, ends, np.diff(line, prepend=-1) > 0, rough, numbers, shapes)


def _neighbours(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words before and after each one in its line."""
    before = np.where(first, _NONE, np.append(_NONE, ids[:-1]))
    after = np.where(np.append(first[1:], True), _NONE, np.append(ids[1:], _NONE))
    return before, after


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def _gradients(scores: np.ndarray, moves: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-probability of the labels grows with each word's scores and
    with the moves between labels.  Lines are rows, filled up on the right."""
    lines, length, states = scores.shape
    forward, backward = scores.copy(), np.zeros_like(scores)
    for i in range(1, length):
        step = _log_sum(forward[:, i - 1, :, None] + moves, 1) + scores[:, i]
        forward[:, i] = np.where(inside[:, i, None], step, forward[:, i - 1])
    for i in range(length - 2, -1, -1):
        step = _log_sum(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
        backward[:, i] = np.where(inside[:, i + 1, None], step, 0)
    total = _log_sum(forward[:, -1], 1)
    truth = np.eye(states)[labels] * inside[:, :, None]
    expected = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
    pairs = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    pairs = np.exp(np.where(inside[:, 1:, None, None], pairs, -np.inf)).sum((0, 1))
    return truth - expected, np.einsum("nls,nlt->st", truth[:, :-1], truth[:, 1:]) - pairs


class ShapeLabels:
    """A conditional random field over word shapes.

    ``examples`` holds lines of text with ``[kind words]`` around personal
    data.  Shapes that they lack are judged by their number of digits.
    """

    def __init__(self, examples: str = EXAMPLES, steps: int = 300, rate: float = 0.3, decay: float = 0.02):
        text, spans = "", []
        for part in re.split(r"(\[\w+ [^]]*\])", examples):
            kind, marked = part[1:-1].split(" ", 1) if part[:1] == "[" else ("", part)
            if kind:
                spans.append((len(text), len(text) + len(marked), kind))
            text += marked
        self.kinds = sorted({kind for *_, kind in spans})
        words = read_words(text)
        self.known = {shape: _KNOWN + i for i, shape in enumerate(sorted({*words.shapes}))}
        size, states = _KNOWN + len(self.known), 1 + len(self.kinds)
        labels = np.zeros(len(words.starts), np.int64)
        for start, end, kind in spans:
            labels[(words.ends > start) & (words.starts < end)] = 1 + self.kinds.index(kind)

        # what speaks for a word's label: its exact and rough shape, and both of its neighbours
        exact = self._ids(words)
        features = [ids for of in (exact, words.rough) for ids in (of, *_neighbours(of, words.first))]
        features = np.stack([f + size * (i % 3) for i, f in enumerate(features)], 1)
        line = np.cumsum(words.first) - 1
        place = np.arange(len(line)) - np.flatnonzero(words.first)[line]
        inside = np.zeros((line[-1] + 1, place.max() + 1), bool)
        inside[line, place] = True
        truth = np.zeros(inside.shape, np.int64)
        truth[line, place] = labels
        weights, self.moves = np.zeros((3 * size, states)), np.zeros((states, states))
        seen = [np.full_like(weights, 1e-6), np.full_like(self.moves, 1e-6)]
        scores = np.zeros((*inside.shape, states))
        for _ in range(steps):
            scores[line, place] = weights[features].sum(1)
            of_words, of_moves = _gradients(scores, self.moves, inside, truth)
            of_weights = np.zeros_like(weights)
            np.add.at(of_weights, features, of_words[line, place][:, None])
            for values, gradient, total in zip((weights, self.moves), (of_weights, of_moves), seen):
                gradient -= decay * values
                total += gradient**2
                values += rate * gradient / np.sqrt(total)
        # a known shape adds what its rough one says
        rough_of = np.arange(size)
        rough_of[exact] = words.rough
        known = (np.arange(size) >= _KNOWN)[:, None]
        self.tables = [(t + np.where(known, t[rough_of], t)).astype(np.float32) for t in np.split(weights, 3)]

    def _ids(self, words: Words) -> np.ndarray:
        ids = words.rough.astype(np.int64)
        for i, shape in zip(words.numbers.tolist(), words.shapes):
            ids[i] = self.known.get(shape, ids[i])
        return ids

    def labels(self, words: Words) -> np.ndarray:
        """The best labels of each line, 0 for no personal data.

        Where even the best run of other labels through a word scores less
        than label 0 throughout, the word has label 0.  The Viterbi search
        runs over the few words that this leaves open, all stretches at once.
        """
        ids = self._ids(words)
        scores = sum(table[of] for table, of in zip(self.tables, (ids, *_neighbours(ids, words.first))))
        # the most that another label gains at each word and by the move to the next
        stay = (self.moves[1:, 1:] - self.moves[0, 0]).max()
        gain = scores[:, 1:].max(1, initial=-np.inf).astype(np.float64) - scores[:, 0] + stay
        total = np.append(0, np.cumsum(gain))
        least_before = np.minimum.accumulate(total[:-1])
        most_after = np.maximum.accumulate(total[:0:-1])[::-1]
        # a run's last move leads back to 0, and lines begin and end without a move
        ends_gain = 2 * max(0, (self.moves[0] - self.moves[0, 0]).max(), (self.moves[:, 0] - self.moves[0, 0]).max())
        open_words = np.flatnonzero(most_after - least_before - stay + ends_gain > -1e-3)
        found = np.zeros(len(ids), np.int64)
        if not len(open_words):
            return found
        last = np.append(words.first[1:], True)
        scores = scores[open_words].astype(np.float64)
        begins = (np.diff(open_words, prepend=-2) > 1) | words.first[open_words]
        ends = np.append(begins[1:], True)
        # settled words beside a stretch have label 0
        scores[begins & ~words.first[open_words]] += self.moves[0]
        scores[ends & ~last[open_words]] += self.moves[:, 0]
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(open_words))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        came_from = np.zeros(scores.shape, np.int64)
        for i in range(1, sizes[0]):
            at = starts[: np.searchsorted(-sizes, -i)] + i
            ways = scores[at - 1][:, :, None] + self.moves
            came_from[at] = ways.argmax(1)
            scores[at] += ways.max(1)
        best = scores.argmax(1)
        for i in range(sizes[0] - 1, 0, -1):
            at = starts[: np.searchsorted(-sizes, -i)] + i
            best[at - 1] = came_from[at, best[at]]
        found[open_words] = best
        return found

    def find(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Kind, start and end of the personal data in a text, by start."""
        start = 0
        while start < len(text):
            stop = text.find("\n", start + _TOGETHER) + 1 or len(text)
            part = text[start:stop]
            words = read_words(part)
            labels = self.labels(words)
            line = np.cumsum(words.first)
            at = np.flatnonzero(labels)
            runs = groupby(at.tolist(), key=lambda i: (line[i], labels[i], i - np.searchsorted(at, i)))
            for (_, label, _), run in runs:
                run = [*run]
                a, b = int(words.starts[run[0]]), int(words.ends[run[-1]])
                core = re.search(r"[^\W_](?:.*[^\W_])?", part[a:b], re.DOTALL)
                if core and sum(map(str.isdigit, core[0])) >= LEAST_DIGITS:
                    a, b = a + core.start(), a + core.end()
                    # an area code keeps its opening bracket
                    a -= part[a - 1 : a] == "(" and ")" in part[a:b]
                    yield self.kinds[label - 1], start + a, start + b
            start = stop


@lru_cache(maxsize=1)
def _learned() -> ShapeLabels:
    return ShapeLabels()


def find_personal_data(texts: list[str], model: ShapeLabels) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end of the personal data of each text, by kind and
    start.  What overlaps data with a form of their own is left out."""
    found = [find_forms(t) for t in texts]
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    learned: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for kind, a, b in model.find("\n".join(texts)):
        i = int(np.searchsorted(starts, a, "right")) - 1
        a, b = a - int(starts[i]), b - int(starts[i])
        if not any(x < b and a < y for _, x, y in found[i]):
            learned[i].append((kind, a, b))
    return [of_forms + sorted(more) for of_forms, more in zip(found, learned)]


def scan_personal_data(docs: DataFrame, examples: str = EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data of every whole text.

    Returns the id and ``found``, an array of kind, start and end in
    characters, for each input row: first the kinds of ``FORMS`` in that
    order, then those that ``examples`` marks, each by start.  Null and empty
    texts have none.  Repeated rows and null ids are kept; other columns are
    ignored.  The model is learned once, in the driver, from ``examples``.
    """
    model = _learned() if examples is EXAMPLES else ShapeLabels(examples)
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])

    def start():
        return lambda texts: [
            [[dict(kind=k, start=a, end=b) for k, a, b in spans] for spans in find_personal_data(texts, model)]
        ]

    return map_texts(docs, start, [StructField("found", ArrayType(span))], id_col, text_col)
