"""Documents that hold benchmark items, word for word or edited.

Pairs of neighbouring words from an item are seeds, however common they are.
Wherever a document has a seed, the passage around it is aligned with the item
(Smith-Waterman over words) and the alignment's score decides.  Passages that
hold too few of the item's words to reach the least score are passed over.

An alignment without a seed has an edit between any two matches, so with an
item of n words it gets n + 1 points at most, where an unchanged copy gets 2 n.
Every copy that gets more than n + 1 is therefore found.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakestrata.llm.common import text_slices

#: Words of the shortest item that is searched.
LEAST_WORDS = 3
#: Alignment points for an equal word, a changed one and one left out or added.
MATCH, CHANGE, GAP = 2, -1, -1
#: Bytes of item text that the tasks hold at a time.
BLOCK_BYTES = 16 << 20
#: Seeds of a document, and passages, that are looked at together.
HITS, PASSAGES = 1 << 20, 1 << 12
#: ASCII capitals become small; other ASCII than letters and digits becomes a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and characters beyond ASCII, in
    lower case."""
    return text.encode().translate(_WORD_BYTES).split()


@dataclass
class Items:
    """Benchmark items as word numbers (from 1; 0 is any other word), and
    their seeds: item and place, ordered by code.  ``code`` has each code once and
    ``first`` where its seeds begin."""

    texts: list[str]

    def __post_init__(self):
        split = [words_of(t) for t in self.texts]
        self.number = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words), 1)}
        self.words = [np.array([self.number[w] for w in words], np.int64) for words in split]
        self.lengths = np.array([len(w) for w in self.words])
        self.flat, self.starts = np.concatenate(self.words), np.cumsum(self.lengths) - self.lengths
        codes = [self.seed_codes(w if len(w) >= LEAST_WORDS else w[:0])[0] for w in self.words]
        code = np.concatenate(codes)
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        order = np.argsort(code, kind="stable")
        self.item, self.place = item[order], place[order]
        self.code, first = np.unique(code[order], return_index=True)
        self.first = np.append(first, len(code))

    def seed_codes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all pairs of known words, and where they start."""
        at = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        return words[at] * (len(self.number) + 1) + words[at + 1], at

    def numbers(self, text: str) -> np.ndarray:
        return np.array([*map(self.number.get, words_of(text), repeat(0))], np.int64)

    def words_in(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of the given items in a row, and where each item begins."""
        sizes = self.lengths[item]
        first = np.cumsum(sizes) - sizes
        return self.flat[np.arange(sizes.sum()) + np.repeat(self.starts[item] - first, sizes)], first

    def held(self, words: np.ndarray, item: np.ndarray) -> np.ndarray:
        """How many words of each item a whole text holds."""
        present = np.zeros(len(self.number) + 1, bool)
        present[words] = True
        wanted, first = self.words_in(item)
        return np.add.reduceat(present[wanted], first, dtype=np.int64)

    def shared(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How many words of each item the passage from ``start`` to ``stop``
        of a text holds: no alignment matches more."""
        order = np.argsort(words, kind="stable")
        known = np.append(words[order] * (len(words) + 1) + order, np.iinfo(np.int64).max)
        sizes = self.lengths[item]
        wanted, first = self.words_in(item)
        wanted = wanted * (len(words) + 1)
        # the first place of the word in the passage or after it
        place = known[np.searchsorted(known, wanted + np.repeat(np.maximum(start, 0), sizes))]
        return np.add.reduceat(place < wanted + np.repeat(np.clip(stop, 0, len(words)), sizes), first, dtype=np.int64)


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The best local alignment score of each row of ``passages`` with the
    same row of ``items``; numbers below 1 match nothing."""
    steps = -GAP * np.arange(1, passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in items.T:
        equal = (passages == word[:, None]) & (word[:, None] > 0)
        new = np.maximum(row[:, :-1] + np.where(equal, MATCH, CHANGE), row[:, 1:] + GAP)
        new = np.maximum(new, 0)
        # words added to the passage: each costs a gap from the best place before
        new = np.maximum.accumulate(new + steps, 1) - steps
        # places after the end of an item keep the score without adding to it
        row[:, 1:] = np.where(word[:, None] > 0, new, row[:, 1:])
        best = np.maximum(best, row.max(1))
    return best


def _matches(items: Items, texts: list[str], least: float) -> list[tuple[int, int, float]]:
    """Text, item and score of all items found in the texts."""
    found: list[tuple[int, int, float]] = []
    for n, text in enumerate(texts):
        words = items.numbers(text)
        codes, at = items.seed_codes(words)
        code = np.minimum(np.searchsorted(items.code, codes), len(items.code) - 1)
        seeds = np.flatnonzero(items.code[code] == codes)
        if not len(seeds):
            continue
        at, low, high = at[seeds], items.first[code[seeds]], items.first[code[seeds] + 1]
        best: dict[int, float] = {}
        for some in np.array_split(np.arange(len(seeds)), min((high - low).sum() // HITS + 1, len(seeds))):
            counts = high[some] - low[some]
            hit = np.repeat(low[some] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            # windows twice as long as the item start half an item before its first word
            begin = np.repeat(at[some], counts) - items.place[hit]
            pace = np.maximum(items.lengths[items.item[hit]] // 2, 1)
            code = np.unique(begin // pace * len(items.texts) + items.item[hit])
            windows = np.stack((code % len(items.texts), code // len(items.texts)), 1)
            for part in np.array_split(windows, len(windows) // PASSAGES + 1):
                _score(items, words, part, least, best)
        found += [(n, k, s) for k, s in best.items() if s >= least]
    return found


def _score(items: Items, words: np.ndarray, windows: np.ndarray, least: float, best: dict[int, float]) -> None:
    """Raise ``best``, the score of each item, by the windows (item and number)
    of a text that can reach ``least``."""
    windows = windows[items.held(words, windows[:, 0]) >= least * items.lengths[windows[:, 0]]]
    if not len(windows):
        return
    item, sizes = windows[:, 0], items.lengths[windows[:, 0]]
    start = (windows[:, 1] - 1) * np.maximum(sizes // 2, 1)
    stop = start + sizes * 5 // 2 + 4
    likely = np.flatnonzero(items.shared(words, item, start, stop) / sizes >= least)
    likely = likely[np.argsort(sizes[likely], kind="stable")]
    for part in np.split(likely, range(256, len(likely), 256)) if len(likely) else ():
        longest = int(sizes[part].max())
        places = start[part, None] + np.arange(longest * 5 // 2 + 4)
        inside = (places >= 0) & (places < len(words)) & (places < stop[part, None])
        passages = np.where(inside, words[np.where(inside, places, 0)], 0)
        wanted = np.zeros((len(part), longest), np.int64)
        for i, k in enumerate(item[part]):
            wanted[i, : items.lengths[k]] = items.words[k]
        for k, score in zip(item[part].tolist(), (align(passages, wanted) / (MATCH * sizes[part])).tolist()):
            best[k] = max(score, best.get(k, 0.0))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    least: float = 0.5,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with ``score``:
    the alignment's share of what an unchanged copy scores, at least
    ``least``.

    Items are searched in blocks of bounded size, each in all documents, so
    any number of them can be given.  Null and empty texts, and items of fewer
    than three words, match nothing.  Repeated rows give repeated pairs; null
    ids are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    docs, benchmark = docs.select(id_col, text_col), benchmark.select(item_col, text_col)
    total = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    out = StructType([docs.schema[id_col], benchmark.schema[item_col], StructField("score", DoubleType())])
    found = spark.createDataFrame([], out)
    for k in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == k).where(F.length(text_col) > 0).collect()
        items = Items([row[1] for row in block]) if block else None
        if items is None or not len(items.code):
            continue
        shared = spark.sparkContext.broadcast(items)
        ids = pa.array([row[0] for row in block])
        found = found.unionByName(docs.mapInArrow(_search(shared, ids, least, id_col, item_col), out))
    return found


def _search(items, ids: pa.Array, least: float, id_col: str, item_col: str):
    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                rows = _matches(items.value, [t or "" for t in part.column(1).to_pylist()], least)
                columns = [part.column(0).take(pa.array([r[0] for r in rows], pa.int64()))]
                columns += [ids.take(pa.array([r[1] for r in rows], pa.int64())), pa.array([r[2] for r in rows], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, item_col, "score"])

    return run
