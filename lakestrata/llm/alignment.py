"""How two tokenizers cut the same texts, token by token.

A token of one is linked to those of the other that share bytes with it.  How
common a link is shows which tokens correspond.  A first pass over the texts
finds every linked pair of ids and in how many documents it stands; a minimal
perfect hash gives each pair a place in dense count vectors, which are summed
in a tree.  A second pass aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from lakestrata.llm.bpe import _byte_letters
from lakestrata.llm.common import stored, text_slices, without_collector

#: Pairs that a task holds with their counts; more take several passes.
PIECE_PAIRS = 1 << 22
#: Count vectors that are summed at a time.
FAN_IN = 64
#: Ids of the first tokenizer whose pairs are hashed together.
_SHARD_IDS = 256
#: A pair is its first id times this and its second id.
_SECOND = 1 << 32
#: Bytes or characters of text that are aligned together.
_TOGETHER = 1 << 20
#: Stretches of text that a task remembers before it starts anew.
_REMEMBERED = 200_000
#: What stands between a space that follows other text and the next such
#: space.  No token of either tokenizer reaches over these borders.
_STRETCH = re.compile(r" (\s*\S*(?:[^\S ]\s*\S*)*)")
_BORDER = re.compile(r"(?<=\S) ")
_LOOSE_SPACE = re.compile(r"\s ")
#: How byte-level vocabularies split texts before they merge bytes.
_BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PerfectHash:
    """Numbers n distinct whole numbers from 0 to n - 1.

    Each level has half as many places again as keys are left; a key that
    shares its place with no other keeps it, the rest go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        #: For each level, the number of the key at each place, or -1.
        self.levels: list[np.ndarray] = []
        before = 0
        while len(keys):
            size = len(keys) + len(keys) // 2 + 1
            at = self._places(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.where(alone, before - 1 + np.cumsum(alone), -1).astype(np.int32))
            before += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return ((x ^ x >> np.uint64(31)) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for one that was not
        among the hashed keys."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, places in enumerate(self.levels):
            found[left] = places[self._places(keys[left], level, len(places))]
            left = left[found[left] < 0]
        return found


class PairTable:
    """Pairs with one number each: a perfect hash for every run of first ids,
    and the hashed pairs to tell others from them."""

    def __init__(self, shards: dict[int, np.ndarray]):
        self.hashes = {shard: PerfectHash(pairs) for shard, pairs in shards.items()}
        self.pairs = {}
        for shard, pairs in shards.items():
            self.pairs[shard] = np.empty_like(pairs)
            self.pairs[shard][self.hashes[shard].numbers(pairs)] = pairs
        self.counts: dict[int, np.ndarray] = {}
        self.best: dict[int, np.ndarray] = {}

    def set_counts(self, counts: dict[int, np.ndarray]) -> None:
        """Keep each pair's count, and the highest one of every first id."""
        self.counts = counts
        for shard, of_pairs in counts.items():
            self.best[shard] = np.zeros(_SHARD_IDS, np.int64)
            np.maximum.at(self.best[shard], self.pairs[shard] // _SECOND % _SHARD_IDS, of_pairs)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each pair, 0 if it is not held, and whether none of
        its first id is higher."""
        count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        order = np.argsort(pairs)
        shard_of = pairs[order] // _SECOND // _SHARD_IDS
        for shard in {*shard_of.tolist()} & self.hashes.keys():
            at = order[np.searchsorted(shard_of, shard) : np.searchsorted(shard_of, shard, "right")]
            number = self.hashes[shard].numbers(pairs[at])
            held = self.pairs[shard][number] == pairs[at]
            at, number = at[held], number[held]
            count[at] = self.counts[shard][number]
            best[at] = count[at] == self.best[shard][pairs[at] // _SECOND % _SHARD_IDS]
        return count, best


class Vocabularies:
    """Both tokenizers and the bytes of their ids."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        value = {letter: byte for byte, letter in enumerate(_byte_letters())}
        spec = json.loads(byte_spec)
        special = {token["id"] for token in spec["added_tokens"]}
        vocabulary = sorted((i, token) for token, i in spec["model"]["vocab"].items() if i not in special)
        first_bytes = [bytes(value[c] for c in token) for _, token in vocabulary]
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if [i for i, _ in vocabulary] != [*range(len(vocabulary))] or merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary do not follow its merges")
        self.first = tiktoken.Encoding(
            "byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks={b: i for i, b in enumerate(first_bytes)}, special_tokens={}
        )
        self.second = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array([*map(len, of)], np.int64) for of in (first_bytes, second_bytes)]
        self.letters = [np.frombuffer(b"".join(of), np.uint8) for of in (first_bytes, second_bytes)]
        #: The piece model adds a space to a text, but not to an empty one.
        self.space = [self.second.piece_to_id("▁")]
        #: Each id of both, with each sign that can follow it.
        ids = [str(i) for of in (first_bytes, second_bytes) for i in range(len(of))]
        self.shown = [i + sign for sign in ",|;" for i in ids]
        self.shown_lengths = np.array([*map(len, self.shown)], np.int64)

    def _encode_first(self, texts: list[str]) -> np.ndarray:
        """The ids of stretches behind their spaces, one after another.

        They are read as one text, which is cut only after white space: there
        the next space would no longer be a border.
        """
        cuts = [i for i, t in enumerate(texts, 1) if t[-1].isspace()]
        parts = ["".join(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if a < b]
        return np.concatenate([self.first.encode_to_numpy(p, disallowed_special=()) for p in parts]).astype(np.int64)

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Whether both tokenizers give each stretch back, and the number of
        tokens and the ids of those where they do."""
        texts = [f" {s}" for s in stretches]
        data = [t.encode() for t in texts]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        first = self._encode_first(texts)
        # its tokens always hold the bytes of the text, so their ends tell the stretches apart
        stops = np.searchsorted(np.cumsum(self.lengths[0][first]), np.cumsum(sizes), "right")
        second = [of or self.space for of in self.second.encode(stretches, num_threads=1)]
        counts = [np.diff(stops, prepend=0), np.fromiter(map(len, second), np.int64, len(second))]
        ids = [first, np.fromiter(chain.from_iterable(second), np.int64, counts[1].sum())]
        good = np.ones(len(texts), bool)
        for of, n, lengths in zip(ids, counts, self.lengths):
            good &= np.add.reduceat(lengths[of], np.cumsum(n) - n) == sizes
        data = np.frombuffer(b"".join([d for d, g in zip(data, good.tolist()) if g]), np.uint8)
        same = np.ones(len(data), bool)
        for of, n, lengths, letters in zip(ids, counts, self.lengths, self.letters):
            of = of[np.repeat(good, n)]
            same &= letters[_runs((np.cumsum(lengths) - lengths)[of], lengths[of])] == data
        if len(data):
            good[good] = np.logical_and.reduceat(same, np.cumsum(sizes[good]) - sizes[good])
        return good, [n[good] for n in counts], [of[np.repeat(good, n)] for of, n in zip(ids, counts)]


@lru_cache(maxsize=1)
def _vocabularies(byte_spec: str, piece_model: bytes) -> Vocabularies:
    return Vocabularies(byte_spec, piece_model)


class Aligner:
    """Cuts stretches of text with both tokenizers and links their tokens.

    Stretches are numbered as they come.  ``sizes`` has a row for each: tokens
    of the first, of the second, groups, links, then ``n_best`` and
    ``count_sum`` by ``table``.  ``broken`` tells those that a tokenizer does
    not give back.  With a table ``groups`` shows the ids of each stretch,
    without one ``links`` holds its pairs up to ``stops``.
    """

    def __init__(self, byte_spec: str, piece_model: bytes, table: PairTable | None = None):
        self.of = _vocabularies(byte_spec, piece_model)
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.sizes = np.zeros((0, 6), np.int64)
        self.broken = np.zeros(0, bool)
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.stops = np.zeros(0, np.int64)

    @without_collector
    def learn(self, stretches: list[str]) -> None:
        """Align stretches that have no number yet."""
        good, counts, ids = self.of.encode(stretches)
        sizes, groups, link_count = np.zeros((len(good), 6), np.int64), [""] * len(good), np.zeros(len(good), np.int64)
        linked = np.zeros(0, np.int64)
        if good.any():
            # all stretches in a row: where each token, link and group ends
            ends = [np.cumsum(lengths[of]) for lengths, of in zip(self.of.lengths, ids)]
            both = np.sort(np.concatenate(ends), kind="stable")
            links, shared = _distinct(both), both[1:][both[1:] == both[:-1]]
            linked = ids[0][np.searchsorted(ends[0], links)] * _SECOND + ids[1][np.searchsorted(ends[1], links)]
            stops = ends[0][np.cumsum(counts[0]) - 1]
            link_stop = np.searchsorted(links, stops, "right")
            link_count[good] = np.diff(link_stop, prepend=0)
            sizes[good, :4] = np.stack([*counts, np.diff(np.searchsorted(shared, stops, "right"), prepend=0), link_count[good]], 1)
            if self.table:
                starts = np.append(0, link_stop[:-1])
                for column, values in zip((5, 4), self.table.look_up(linked)):
                    sizes[good, column] = np.add.reduceat(values.astype(np.int64), starts)
                shown = self._show(ids, [np.searchsorted(shared, e) for e in ends], np.cumsum(sum(counts)))
                for i, text in zip(np.flatnonzero(good).tolist(), shown):
                    groups[i] = text
        self.number.update(zip(stretches, range(len(self.broken), len(self.broken) + len(good))))
        self.sizes, self.broken = np.concatenate((self.sizes, sizes)), np.append(self.broken, ~good)
        if self.table:
            self.groups += groups
        else:
            self.stops = np.append(self.stops, len(self.links) + np.cumsum(link_count))
            self.links = np.append(self.links, linked)

    def _show(self, ids: list[np.ndarray], group: list[np.ndarray], stops: np.ndarray) -> Iterator[str]:
        """The ids of each stretch by group, those of the first tokenizer
        before those of the second; ``stops`` counts both."""
        side = np.concatenate([2 * group[0], 2 * group[1] + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        # a comma within a side, a bar between both, a semicolon behind a group
        sign = np.append(np.where(side[1:] == side[:-1], 0, np.where(side[:-1] % 2 == 0, 1, 2)), 2)
        piece = np.concatenate([ids[0], ids[1] + len(self.of.lengths[0])])[order] + sign * (len(self.of.shown) // 3)
        text = "".join([self.of.shown[i] for i in piece.tolist()])
        ends = np.cumsum(self.of.shown_lengths[piece])[stops - 1].tolist()
        return (text[a : b - 1] for a, b in zip([0, *ends], ends))

    def read(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A row of ``texts`` and a number for every stretch, in order, many
        at a time.  The numbers hold until more are asked for."""
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for row, text in enumerate(texts):
            text = f" {text}" if text else ""
            start = 0
            while start < len(text):
                border = _BORDER.search(text, start + _TOGETHER)
                stop = border.start() if border else len(text)
                loose = _LOOSE_SPACE.search(text, start, stop)
                waiting.append((row, _STRETCH.findall(text, start, stop) if loose else text[start + 1 : stop].split(" ")))
                size += stop - start
                start = stop
                if size >= _TOGETHER:
                    yield self._numbered(waiting)
                    waiting, size = [], 0
        if waiting:
            yield self._numbered(waiting)

    def _numbered(self, parts: list[tuple[int, list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.number) > _REMEMBERED:
            self.forget()
        stretches = [s for _, of_text in parts for s in of_text]
        if new := {*stretches} - self.number.keys():
            self.learn([*new])
        rows = np.repeat([row for row, _ in parts], [len(of_text) for _, of_text in parts])
        return rows, np.fromiter(map(self.number.__getitem__, stretches), np.int64, len(stretches))

    def pairs(self, rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows and pairs that are linked in these stretches; a row's pair
        may come again."""
        row, number = np.divmod(_distinct(rows * len(self.broken) + numbers), len(self.broken))
        size = np.diff(self.stops, prepend=0)[number]
        return np.repeat(row, size), self.links[_runs(self.stops[number] - size, size)]


def _added(pairs: np.ndarray, counts: np.ndarray, row: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the number of rows that hold each pair to its count."""
    distinct = _distinct(np.append(pairs, held))
    total = np.zeros(len(distinct), np.int64)
    total[np.searchsorted(distinct, pairs)] = counts
    size = max(len(distinct), 1)
    once = _distinct(row * size + np.searchsorted(distinct, held)) % size
    return distinct, total + np.bincount(once, minlength=len(distinct))


def _local_counts(docs: DataFrame, vocabularies, id_col: str, text_col: str) -> DataFrame:
    """The linked pairs of each partition and how many of its documents hold
    them, by runs of first ids."""
    schema = StructType.fromDDL("part int, shard int, pairs array<long>, counts array<long>")
    arrow = to_arrow_schema(schema)

    def table(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        shard, start = np.unique(pairs // _SECOND // _SHARD_IDS, return_index=True)
        offsets = pa.array(np.append(start, len(pairs)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (pairs, counts)]
        part = np.full(len(shard), TaskContext.get().partitionId())
        columns = [pa.array(part, pa.int32()), pa.array(shard, pa.int32()), *lists]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value)
        none = np.zeros(0, np.int64)
        pairs = counts = none
        for part in (p for batch in batches for p in text_slices(batch, column=0, limit=_TOGETHER)):
            texts = [t or "" for t in part.column(0).to_pylist()]
            broken = np.zeros(len(texts), bool)
            linked = [(none, none)]
            for rows, numbers in aligner.read(texts):
                broken[rows[aligner.broken[numbers]]] = True
                linked.append(aligner.pairs(rows, numbers))
            row, held = (np.concatenate(column) for column in zip(*linked))
            pairs, counts = _added(pairs, counts, row[~broken[row]], held[~broken[row]])
            if len(pairs) > PIECE_PAIRS:
                yield table(pairs, counts)
                pairs = counts = none
        if len(pairs):
            yield table(pairs, counts)

    return docs.select(text_col).mapInArrow(run, schema)


def _summed(local: DataFrame, table, shards: list[int]) -> dict[int, np.ndarray]:
    """The corpus-wide counts of the pairs in ``table``, by hash number.

    The sparse counts of up to ``FAN_IN`` partitions become one dense vector,
    and up to ``FAN_IN`` vectors become one until each shard has one.
    """

    def dense(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        total = np.zeros(len(table.value.pairs[shard]), np.int64)
        for pairs, counts in zip(rows.column("pairs"), rows.column("counts")):
            if pairs.is_valid:
                np.add.at(total, table.value.hashes[shard].numbers(pairs.values.to_numpy()), counts.values.to_numpy())
            else:
                total += counts.values.to_numpy()
        columns = {"part": rows.column("part")[:1], "shard": rows.column("shard")[:1], "pairs": [None], "counts": [total]}
        return pa.table(columns, schema=arrow)

    arrow = to_arrow_schema(local.schema)
    rows = local.where(F.col("shard").isin(shards))
    parts = rows.agg(F.max("part")).first()[0] + 1
    while True:
        rows = rows.withColumn("part", F.expr(f"int(part div {FAN_IN})"))
        rows = stored(rows.groupBy("shard", "part").applyInArrow(dense, local.schema))
        parts = -(-parts // FAN_IN)
        if parts == 1:
            found = rows.select("shard", "counts").toArrow()
            return {s.as_py(): c.values.to_numpy() for s, c in zip(found.column("shard"), found.column("counts"))}


def _aligned(docs: DataFrame, vocabularies, table, keep_text: bool) -> DataFrame:
    """Add the counts that ``table`` holds to ``n_best`` and ``count_sum``."""
    added = [*[StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links")], StructField("groups", StringType())]
    schema = StructType([*docs.select("_doc", "_text", "n_best", "count_sum").schema, *added])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value, table.value if table else PairTable({}))
        for part in (p for batch in batches for p in text_slices(batch, limit=_TOGETHER)):
            sizes = np.zeros((part.num_rows, 6), np.int64)
            groups: list[list[str]] = [[] for _ in range(part.num_rows)]
            broken = np.zeros(part.num_rows, bool)
            for rows, numbers in aligner.read([t or "" for t in part.column(1).to_pylist()]):
                broken[rows[aligner.broken[numbers]]] = True
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                sizes[rows[starts]] += np.add.reduceat(aligner.sizes[numbers], starts)
                shown = [aligner.groups[n] for n in numbers.tolist()]
                for row, start, stop in zip(rows[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(shown)]):
                    groups[row].append(";".join(shown[start:stop]))
            sizes[broken] = 0
            before = [part.column(c).to_numpy() for c in (2, 3)]
            texts = part.column(1) if keep_text else pa.nulls(part.num_rows, arrow.field(1).type)
            columns = [part.column(0), texts, before[0] + sizes[:, 4], before[1] + sizes[:, 5], *sizes.T[:4]]
            columns.append(["" if b else ";".join(g) for g, b in zip(groups, broken)])
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

    return docs.select("_doc", "_text", "n_best", "count_sum").mapInArrow(run, schema)


def align_tokenizers(
    docs: DataFrame,
    byte_path: str,
    piece_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    piece_pairs: int = PIECE_PAIRS,
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a piece
    model (B) in every whole text.

    Both read the text behind one space, and strings that look like special
    tokens as plain text.  Tokens are linked where their bytes overlap.  A
    pair of ids counts once for each document that links it.

    Returns, one row per input row, the id; ``n_a`` and ``n_b``, the tokens;
    ``n_groups``, the shortest runs of tokens that start and end together in
    both; ``n_links``; ``n_best``, the links that are the commonest of their A
    id, ties included; ``count_sum``, the counts of all links; and ``groups``,
    the ids as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not give back
    unchanged, have no tokens: zeros and an empty string.  Repeated rows count
    as documents of their own, null ids are kept, and other columns are
    ignored.  Memory follows the longest stretch without a space.

    A task holds about ``piece_pairs`` pairs at a time: should the corpus have
    more, the second pass runs once for each such piece.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_path, encoding="utf-8") as spec, open(piece_path, "rb") as model:
        vocabularies = context.broadcast((spec.read(), model.read()))
    local = stored(_local_counts(docs, vocabularies, id_col, text_col))
    distinct = stored(local.select("shard", F.explode("pairs").alias("pair")).distinct())
    pieces: list[list[int]] = []
    room = 0
    for shard, size in sorted(distinct.groupBy("shard").count().collect()):
        if size > room:
            pieces.append([])
            room = piece_pairs
        pieces[-1].append(shard)
        room -= size

    none = F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"), none.alias("n_best"), none.alias("count_sum"))
    for i, shards in enumerate(pieces):
        found = distinct.where(F.col("shard").isin(shards)).orderBy("shard").toArrow()
        of, pairs = (found.column(c).to_numpy() for c in ("shard", "pair"))
        table = PairTable({s: pairs[np.searchsorted(of, s) : np.searchsorted(of, s, "right")] for s in shards})
        table.set_counts(_summed(local, context.broadcast(table), shards))
        last = i == len(pieces) - 1
        rows = _aligned(rows, vocabularies, context.broadcast(table), keep_text=not last)
        rows = rows if last else stored(rows)
    if not pieces:
        rows = _aligned(rows, vocabularies, None, keep_text=False)
    return rows.select(F.col("_doc").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
