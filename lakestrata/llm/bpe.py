"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

The merges of a word are found with a segment tree over its adjacent pairs:
a leaf holds the rank of a pair, a node the least of its two children, so the
root names the leftmost pair of lowest rank.  A merge changes at most three
leaves, each in logarithmic time.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from lakestrata.llm.common import map_texts, without_collector

#: Marks a pair that cannot be merged; above every rank.
_NONE = 1 << 62
#: Longer words than 2 ** 6 - 3 bytes get a tree of their own.
_SHORT_BITS = 6
#: Words whose trees are worked on together; their arrays fit a CPU's cache.
_ROWS = 2048
#: Stretches of text that a task remembers before it starts anew.
_REMEMBERED = 200_000
#: Bytes of text that are encoded together.
_TOGETHER = 4 << 20


def merge_word(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Apply the merges of a vocabulary to the symbols of one word.

    ``ranks`` gives the rank of a pair of symbols and ``merged`` the symbol
    that a rank produces.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = symbols[:]
    shift = (n - 1).bit_length()
    size = 1 << shift
    tree = [_NONE] * (2 * size)
    rank_of = ranks.get
    for i in range(n - 1):
        rank = rank_of((symbols[i], symbols[i + 1]))
        if rank is not None:
            tree[size + i] = rank << shift | i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))

    def put(pair: int, rank: int | None) -> None:
        i = size + pair
        tree[i] = _NONE if rank is None else rank << shift | pair
        i >>= 1
        while i:
            left, right = tree[2 * i], tree[2 * i + 1]
            least = left if left < right else right
            if tree[i] == least:
                return
            tree[i] = least
            i >>= 1

    while (root := tree[1]) != _NONE:
        at = root & (size - 1)
        gone = after[at]
        follower = after[gone]
        symbols[at] = merged[root >> shift]
        symbols[gone] = -1
        after[at] = follower
        put(gone, None)
        if follower < n:
            before[follower] = at
            put(at, rank_of((symbols[at], symbols[follower])))
        else:
            put(at, None)
        if (previous := before[at]) >= 0:
            put(previous, rank_of((symbols[previous], symbols[at])))
    return [s for s in symbols if s >= 0]


class PairRanks:
    """The merges of a vocabulary, for single pairs and for arrays of them."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.of = {pair: rank for rank, pair in reversed(list(enumerate(pairs)))}
        self.merged = merged
        keys = np.array([a << 32 | b for a, b in self.of], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.fromiter(self.of.values(), np.int64)[order], -1)
        self.merged_array = np.array([*merged, -1], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1; the symbol -1 is in no pair."""
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where((self._keys[at] == keys) & (left >= 0) & (right >= 0), self._ranks[at], -1)


def merge_words(symbols: np.ndarray, ranks: PairRanks) -> np.ndarray:
    """``merge_word`` for many short words at once, one tree to a row.

    Row and column: word and place; -1 fills the first column, at least the
    last two, and, in the result, the places of merged symbols.  The number
    of columns is a power of two.
    """
    n, size = symbols.shape
    shift = size.bit_length() - 1
    symbols = symbols.astype(np.int64)
    places = np.arange(size)

    def leaves(found: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(found < 0, _NONE, found << shift | at)

    tree = np.full((n, 2 * size), _NONE)
    tree[:, size:-1] = leaves(ranks.find(symbols[:, :-1], symbols[:, 1:]), places[:-1])
    for level in range(shift - 1, -1, -1):
        low, high = 1 << level, 2 << level
        tree[:, low:high] = np.minimum(tree[:, 2 * low : 2 * high : 2], tree[:, 2 * low + 1 : 2 * high : 2])
    after = np.tile(np.minimum(places + 1, size - 1), (n, 1))
    before = np.tile(np.maximum(places - 1, 0), (n, 1))
    # flat views: a place of word w is w * size + place, a node w * 2 * size + node
    flat, after, before, tree = (x.reshape(-1) for x in (symbols, after, before, tree))
    word = np.arange(n)
    while True:
        root = tree[word * 2 * size + 1]
        word, root = word[root != _NONE], root[root != _NONE]
        if not len(word):
            return symbols
        row = word * size
        at = root & (size - 1)
        gone = after[row + at]
        follower, previous = after[row + gone], before[row + at]
        new = ranks.merged_array[root >> shift]
        flat[row + at], flat[row + gone] = new, -1
        after[row + at], before[row + follower] = follower, at
        node = np.concatenate((gone, at, previous)) + size
        base = np.tile(word * 2 * size, 3)
        tree[base + node] = np.concatenate(
            (
                np.full(len(word), _NONE),
                leaves(ranks.find(new, flat[row + follower]), at),
                leaves(ranks.find(flat[row + previous], new), previous),
            )
        )
        for _ in range(shift):
            node >>= 1
            child = base + 2 * node
            tree[base + node] = np.minimum(tree[child], tree[child + 1])


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """A vocabulary file with word ends, lower-cased and without white space.

    Characters that Unicode added after version 15 may be classed differently
    than by other readers of the same file.
    """

    def __init__(self, spec_json: str):
        spec = json.loads(spec_json)
        model = spec["model"]
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = PairRanks([(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs])
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + model["end_of_word_suffix"]] for c in letters])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        (split,) = (p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        #: Number of tokens, ids and decoded form of stretches without spaces.
        self.known: dict[str, tuple[int, str, str]] = {"": (0, "", "")}

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        found: list[str] = []
        for part in self.specials.split(text) if "<" in text else (text,):
            if part in self.special:
                found.append(part)
            else:
                # lower() treats a word-final capital sigma specially; the vocabulary does not
                found += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """The ids of each distinct word or special token."""
        ids = {w: [self.special[w]] for w in words if w in self.special}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in {*words} - {*ids}:
            data = word.encode()
            by_size.setdefault(max(3, (len(data) + 2).bit_length()), []).append((word, data))
        for bits, group in ((b, g[i : i + _ROWS]) for b, g in by_size.items() for i in range(0, len(g), _ROWS)):
            if bits > _SHORT_BITS:
                for word, data in group:
                    symbols = self.inner[[*data]].tolist()
                    symbols[-1] = int(self.final[data[-1]])
                    ids[word] = merge_word(symbols, self.ranks.of, self.ranks.merged)
                continue
            lengths = np.array([len(data) for _, data in group])
            symbols = np.full((len(group), 1 << bits), -1)
            inside = (np.arange(1 << bits) >= 1) & (np.arange(1 << bits) <= lengths[:, None])
            codes = np.frombuffer(b"".join([data for _, data in group]), np.uint8)
            symbols[inside] = self.inner[codes]
            symbols[np.arange(len(group)), lengths] = self.final[codes[np.cumsum(lengths) - 1]]
            merged = merge_words(symbols, self.ranks)
            left = merged >= 0
            ends = np.cumsum(left.sum(1)).tolist()
            kept = merged[left].tolist()
            ids.update(zip([w for w, _ in group], [kept[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        return ids

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        ids = self.encode_words(words)
        return [i for w in words for i in ids[w]]

    def decode(self, ids: list[int]) -> str:
        """Tokens keep their word-end marks and are joined by one space."""
        return " ".join([self.names[i] for i in ids])

    @without_collector
    def learn(self, stretches: set[str]) -> None:
        """Encode and decode stretches of text without spaces, to ``known``."""
        if len(self.known) > _REMEMBERED:
            self.known = {"": (0, "", "")}
        words = {s: self.split(s) for s in stretches if s not in self.known}
        ids_of = self.encode_words([w for found in words.values() for w in found])
        for stretch, found in words.items():
            ids = ids_of[found[0]] if len(found) == 1 else [i for w in found for i in ids_of[w]]
            self.known[stretch] = len(ids), " ".join(map(str, ids)), self.decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns the id, ``n_tokens``, ``ids`` (decimal ids joined by one space)
    and ``decoded``, one row per input row.  A null or empty text, or one of
    white space only, has no tokens and two empty strings.  Repeated rows and
    null ids are kept; other columns are ignored.  The vocabulary file (a few
    MB) is read by the driver and sent to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        # made anew for each task, as workers live on and what it remembers is large
        bpe = WordBpe(spec.value)

        def rows(texts: list[str]) -> list:
            stretches = [t.replace("\n", " ").split(" ") for t in texts]
            bpe.learn({s for found in stretches for s in found})
            counts, ids, decoded = [], [], []
            for found in stretches:
                parts = [p for s in found if (p := bpe.known[s])[0]]
                counts.append(sum([p[0] for p in parts]))
                ids.append(" ".join([p[1] for p in parts]))
                decoded.append(" ".join([p[2] for p in parts]))
            return [counts, ids, decoded]

        return rows

    fields = [StructField("n_tokens", LongType()), StructField("ids", StringType()), StructField("decoded", StringType())]
    return map_texts(docs, start, fields, id_col, text_col, _TOGETHER)
