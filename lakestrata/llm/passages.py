"""Passages that documents repeat, found with sorted suffixes.

A string of 50 bytes can only repeat where its anchors do: the places whose 16
bytes have the least hash among the 35 in the string.  Documents are dealt
into blocks; a block asks which of its anchors occur elsewhere, and sends the
surroundings of those to as many shards, packed together.  A shard sorts all suffixes of its pieces by
induction, reads equal 50-byte strings off the common prefixes of neighbours,
and tells each piece which of its strings an earlier document has.  Very many
pieces around one anchor are sorted by what stands before and after it instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Bytes of a repeated string and of an anchor; strings around an anchor; bytes of all these together.
LENGTH, ANCHOR = 50, 16
AROUND = LENGTH - ANCHOR + 1
PIECE = 2 * LENGTH - ANCHOR
#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20
#: Pieces whose suffixes are sorted together at most.
SORTED_PIECES = 1 << 13
#: Bytes of text whose anchors are found together.
_TOGETHER = 1 << 17
#: Marks all strings of a piece.
_ALL = (1 << AROUND) - 1
#: Stands for the id of rows without one.
_AFTER_ALL = (1 << 63) - 1
#: Fills the surroundings of an anchor beyond the text; no UTF-8 text holds it.
_OUTSIDE = b"\xff"
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(29))
    x = x * _ODD[2]
    return x ^ (x >> np.uint64(32))


def _sliding(x: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``AROUND`` values in a row."""
    width, total = 1, len(x) - AROUND + 1
    while 2 * width <= AROUND:
        x = best(x[:-width], x[width:])
        width *= 2
    return best(x[:total], x[AROUND - width : AROUND - width + total])


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """The anchors of some texts: where the piece around each starts in
    ``data``, and their hashes (40 bits); for each text the number of anchors
    before its own, and where the piece around its first byte starts; ``data``,
    which holds the texts and what surrounds them."""
    gap = _OUTSIDE * (AROUND - 1)
    data = gap + gap.join(texts) + gap + _OUTSIDE * AROUND
    sizes = np.array([len(t) + len(gap) for t in texts])
    starts = np.cumsum(sizes) - sizes
    eight = _words(np.frombuffer(data, np.uint8))
    hashes = _mix(eight[:-8] * _ODD[0] ^ eight[8:] * _ODD[1])
    least = _sliding(hashes, np.minimum)
    end = 0
    for text, start in zip(texts, (starts + len(gap)).tolist()):
        least[end:start] = 0  # no string of one text starts there
        end = start + max(len(text) - LENGTH + 1, 0)
    least[end:] = 0
    inner = hashes[len(gap) : -len(gap)]
    at = np.flatnonzero(_sliding(least, np.maximum) == inner)
    return at, (inner[at] >> np.uint64(24)).astype(np.int64), np.searchsorted(at, starts), starts, data


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Suffixes ordered by induction from ``seeds``, the starts of leftmost
    smaller ones in order.  ``small`` marks suffixes below their successor.

    Buckets are worked through as a whole: what a bucket puts into itself
    makes another round of it.
    """
    size = int(s.max()) + 1
    marks = np.append(small, np.uint8(2))
    larger: list[list[np.ndarray]] = [[] for _ in range(size)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(size)]

    def put(chunk: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        before = chunk - 1  # -1, before the first suffix, finds the mark after the last
        before = before[marks[before] == kind]
        if len(before):
            symbol = s[before]
            order = np.argsort(symbol, kind="stable")
            before, symbol = before[order], symbol[order]
            cuts = np.flatnonzero(np.diff(symbol)) + 1
            for part, c in zip(np.split(before, cuts), symbol[np.append(0, cuts)].tolist()):
                buckets[c].append(part)

    order = np.argsort(s[seeds], kind="stable")
    seeds = seeds[order]
    ends = np.searchsorted(s[seeds], np.arange(size + 1))
    put(np.array([len(s)], np.int32), False, larger)

    def fill(bucket: list[np.ndarray], kind: bool, buckets: list[list[np.ndarray]]) -> None:
        done = 0
        while done < len(bucket):  # it grows meanwhile
            chunk = np.concatenate(bucket[done:])
            done = len(bucket)
            put(chunk, kind, buckets)

    for c in range(size):
        fill(larger[c], False, larger)
        put(seeds[ends[c] : ends[c + 1]], False, larger)
    for c in reversed(range(size)):
        fill(smaller[c], True, smaller)
        if larger[c]:
            put(np.concatenate(larger[c])[::-1], True, smaller)
    parts = [p for c in range(size) for p in (*larger[c], *(x[::-1] for x in reversed(smaller[c])))]
    return np.concatenate(parts)


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``s`` (small numbers) in order, as far as ``depth``
    symbols tell them apart."""
    n = len(s)
    change = np.flatnonzero(s[:-1] != s[1:])
    small = np.zeros(n, bool)
    rises = np.repeat(s[change] < s[change + 1], np.diff(change, prepend=-1))
    small[: len(rises)] = rises
    starts = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(starts) > 1:
        # the first induction sorts the substrings between the starts
        ordered = _induce(s, small, starts)
        is_start = np.zeros(n, bool)
        is_start[starts] = True
        ordered = ordered[is_start[ordered]]
        length = np.empty(n, np.int32)
        length[starts] = np.diff(starts, append=n - 1) + 1
        length = length[ordered]
        same = length[:-1] == length[1:]
        left, k = np.flatnonzero(same), 0
        while len(left) and k < depth:
            equal = s[ordered[left] + k] == s[ordered[left + 1] + k]
            same[left[~equal]] = False
            k += 1
            left = left[equal & (length[left] > k)]
        name = np.empty(n, np.int64)
        name[ordered] = np.concatenate(([0], np.cumsum(~same)))
        # the string of names is sorted in turn, twice as far in each step
        rank, step = name[starts], 1
        while rank.max() + 1 < len(rank) and step < depth:
            key = rank * (len(rank) + 1) + np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))[: len(rank)]
            rank = np.unique(key, return_inverse=True)[1]
            step *= 2
        starts = starts[np.argsort(rank, kind="stable")]
    return _induce(s, small, starts)


def earlier_strings(pieces: list[bytes], docs: np.ndarray) -> np.ndarray:
    """For each piece a number whose bit k tells whether its string from byte k
    on is in a piece of a smaller document."""
    data = np.frombuffer(b"\0".join(pieces) + b"\0" * 8, np.uint8)
    size = PIECE + 1
    order = suffix_array(data[: len(pieces) * size], PIECE)
    piece, start = np.divmod(order, np.int32(size))
    # later suffixes end before a string does
    whole = start < AROUND
    order, piece, start = order[whole], piece[whole], start[whole]
    eight = _words(data)
    # suffixes whose common prefix with the one before spans a string
    common = np.arange(1, len(order))
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        common = common[eight[order[common] + k] == eight[order[common - 1] + k]]
    differs = np.ones(len(order), bool)
    differs[common] = False
    first = np.flatnonzero(differs)
    owner = docs[piece]
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(order)))
    found = np.zeros((len(pieces), AROUND), bool)
    found[piece, start] = least < owner
    return found @ (1 << np.arange(AROUND))


def _classes(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte rows, and how many first bytes each shares with the
    one before it in that order."""
    order = np.lexsort(sides.T[::-1])
    same = np.ones((len(sides), sides.shape[1] + 1), bool)
    same[1:, :-1] = sides[order[1:]] == sides[order[:-1]]
    same[:, -1] = False
    return order, same.argmin(1)


def earlier_strings_around(pieces: list[bytes], docs: np.ndarray) -> np.ndarray:
    """What ``earlier_strings`` tells, for pieces around one anchor.

    A string is then known by its bytes before the anchor and those after it.
    Each side is sorted once, so a piece takes some hundred bytes of memory
    where the suffixes of all its bytes take thousands.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, PIECE)
    sides = [_classes(data[:, AROUND - 2 :: -1]), _classes(data[:, LENGTH:])]
    found = np.zeros(len(pieces), np.int64)
    for k in range(AROUND):
        key = np.zeros(len(pieces), np.int64)
        for (order, shared), length in zip(sides, (AROUND - 1 - k, k)):
            key *= len(pieces)
            key[order] += np.cumsum(shared < length)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        least = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(first, append=len(order)))
        found[order] |= (least < docs[order]).astype(np.int64) << k
    return found


def _texts(block: pa.Table):
    """Row, number and text of each document of a block, always in the same
    order but for equal ones, in lists with about ``_TOGETHER`` bytes."""
    numbers, texts = block.column("rank").to_numpy(), block.column("text")
    part, size = [], 0
    for row in pc.sort_indices(block, sort_keys=[("rank", "ascending"), ("text", "ascending")]).to_pylist():
        text = (texts[row].as_py() or "").encode()
        part.append((row, int(numbers[row]), text))
        size += len(text) + LENGTH
        if size > _TOGETHER:
            yield part
            part, size = [], 0
    if part:
        yield part


def _ask(block: pa.Table) -> pa.Table:
    """The block's distinct anchors, and which of them it has in two texts."""
    found = []
    for part in _texts(block):
        _, hashes, before, _, _ = anchors([text for _, _, text in part])
        owner = np.repeat(np.arange(len(part)), np.diff(before, append=len(hashes)))
        found.append(np.unique(owner << 40 | hashes) & (1 << 40) - 1)
    hashes, counts = np.unique(np.concatenate(found), return_counts=True)
    ends = np.searchsorted(hashes >> 32, np.arange(257))
    rows = [
        (i, block.column("block")[0].as_py(), hashes[a:b].astype(np.uint32).tobytes(), np.packbits(counts[a:b] > 1).tobytes())
        for i, (a, b) in enumerate(zip(ends, ends[1:]))
        if b > a
    ]
    return pa.Table.from_pylist([dict(zip(("shard", "block", "anchors", "twice"), r)) for r in rows], _ASKED)


def _answer(asked: pa.Table) -> pa.Table:
    """For each block those of its anchors that several texts have."""
    own = [np.frombuffer(a, np.uint32) for a in asked.column("anchors").to_pylist()]
    twice = [np.unpackbits(np.frombuffer(t, np.uint8))[: len(a)] for t, a in zip(asked.column("twice").to_pylist(), own)]
    _, at = np.unique(np.concatenate(own), return_inverse=True)
    many = np.bincount(at, 1 + np.concatenate(twice)) > 1
    kept = [a[m].tobytes() for a, m in zip(own, np.split(many[at], np.cumsum([len(a) for a in own])[:-1]))]
    return pa.table([asked.column("shard"), asked.column("block"), pa.array(kept, pa.binary())], schema=_ANSWERED)


def _repeated(block: pa.Table, answers: pa.Table):
    """Row, number and text of each document with the places and hashes of its
    repeated anchors and the pieces around them."""
    parts = [
        np.frombuffer(a, np.uint32).astype(np.int64) | s << 32
        for s, a in zip(answers.column("shard").to_pylist(), answers.column("anchors").to_pylist())
    ]
    known = np.sort(np.concatenate([*parts, [1 << 62]]))
    for part in _texts(block):
        at, hashes, before, starts, data = anchors([text for _, _, text in part])
        keep = known[np.searchsorted(known, hashes)] == hashes
        cuts = np.append(0, np.cumsum(keep))[np.append(before, len(keep))].tolist()
        at, hashes = at[keep], hashes[keep]
        pieces = [data[i : i + PIECE] for i in at.tolist()]
        for (row, number, text), start, a, b in zip(part, starts.tolist(), cuts, cuts[1:]):
            yield row, number, text, at[a:b] - start, hashes[a:b], pieces[a:b]


def _send(shards: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        """The distinct pieces around repeated anchors, each with the first
        document of the block that has it, packed by shard."""
        seen: set[bytes] = set()
        packed: dict[int, tuple[list[int], list[bytes]]] = {}
        for _, number, _, _, hashes, pieces in _repeated(block, answers) if answers.num_rows else ():
            for shard, piece in zip((hashes % shards).tolist(), pieces):
                if piece not in seen:
                    seen.add(piece)
                    numbers, sent = packed.setdefault(shard, ([], []))
                    numbers.append(number)
                    sent.append(piece)
        where = block.column("block")[0].as_py() if packed else None
        pieces = [zstandard.compress(np.array(n, np.int64).tobytes() + b"".join(p)) for n, p in packed.values()]
        return pa.table([pa.array(packed, pa.int64()), pa.array([where] * len(packed), pa.int64()), pieces], schema=_SENT)

    return run


def _sort(sent: pa.Table) -> pa.Table:
    """Which strings of each piece an earlier document has, in the order in
    which each block sent its pieces.

    Equal pieces are sorted once, and only where their anchor also has other
    surroundings.
    """
    pieces, docs = [], []
    for packed in sent.column("pieces"):
        data = zstandard.decompress(packed.as_py())
        start = len(data) // (PIECE + 8) * 8
        docs.append(np.frombuffer(data[:start], np.int64))
        pieces += [data[i : i + PIECE] for i in range(start, len(data), PIECE)]
    numbers = np.concatenate(docs)
    # of equal pieces the one of the smallest document comes last and stays
    order = np.argsort(numbers, kind="stable")[::-1]
    first = dict(zip(map(pieces.__getitem__, order.tolist()), numbers[order].tolist()))
    around: dict[bytes, list[bytes]] = {}
    for piece in first:
        around.setdefault(piece[AROUND - 1 : LENGTH], []).append(piece)
    marks: dict[bytes, int] = {}

    def compare(part: list[bytes], tell: Callable) -> None:
        marks.update(zip(part, tell(part, np.array([first[p] for p in part])).tolist()))

    part: list[bytes] = []
    for _, group in sorted(around.items()):
        if len(group) > SORTED_PIECES:
            compare(group, earlier_strings_around)
        elif len(group) > 1:
            if len(part) + len(group) > SORTED_PIECES:
                compare(part, earlier_strings)
                part = []
            part += group
    if part:
        compare(part, earlier_strings)
    firsts = np.fromiter(map(first.__getitem__, pieces), np.int64, len(pieces))
    found = np.fromiter(map(marks.get, pieces, repeat(0)), np.int64, len(pieces))
    found[firsts != numbers] = _ALL
    told = [zstandard.compress(f.tobytes()) for f in np.split(found, np.cumsum([len(d) for d in docs])[:-1])]
    return pa.table([sent.column("shard"), sent.column("block"), told], schema=_SORTED)


def _remove(text: bytes, starts: np.ndarray) -> tuple[int, int, str]:
    """Removed bytes, removed runs and the digest of the rest, if the strings
    at ``starts`` go."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + LENGTH, -1)
    gone = np.cumsum(depth)[:-1] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def _finish(shards: int, out: pa.Schema):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Remove what the shards found in the block's first document with a
        piece, and all strings of the piece in its later ones."""
        told = answers.filter(answers.column("found").is_valid())
        marks = {
            shard: iter(np.frombuffer(zstandard.decompress(found), np.int64).tolist())
            for shard, found in zip(told.column("shard").to_pylist(), told.column("found").to_pylist())
        }
        first: dict[bytes, tuple[int, int]] = {}
        results: list[tuple] = [()] * block.num_rows
        for row, number, text, at, hashes, pieces in _repeated(block, answers.filter(answers.column("anchors").is_valid())):
            found = []
            for shard, piece in zip((hashes % shards).tolist(), pieces):
                if piece not in first:
                    first[piece] = number, next(marks[shard])
                owner, mark = first[piece]
                found.append(mark if owner == number else _ALL)
            if any(found):
                bits = np.array(found, np.int64)[:, None] >> np.arange(AROUND) & 1
                starts = np.unique((at[:, None] - (AROUND - 1) + np.arange(AROUND))[bits > 0])
                starts = starts[(starts >= 0) & (starts <= len(text) - LENGTH)]
                results[row] = (len(text), *_remove(text, starts))
            else:
                results[row] = len(text), 0, 0, hashlib.sha256(text).hexdigest()
        columns = [block.column("id"), *([pa.array(c, f.type) for c, f in zip(zip(*results), list(out)[1:])])]
        return pa.table(columns, schema=out)

    return run


_ASKED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("twice", pa.binary())])
_ANSWERED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary())])
_SENT = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("pieces", pa.binary())])
_SORTED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("found", pa.binary())])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from every whole text, as UTF-8 bytes, all strings of 50 bytes that
    also start in a document with a smaller id.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept_sha256`` for each input row.  Strings are judged on the input, and
    those of one document only don't count.  Null and empty texts have no
    bytes.  Rows without an id come after all others and, like rows that share
    an id, keep what only they repeat.  Ids must be whole numbers; other
    columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES + 1)
    last = F.lit(_AFTER_ALL)
    dealt = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), last).alias("rank")
    )
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(_ask, "shard long, block long, anchors binary, twice binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "shard long, block long, anchors binary")
    sent = (
        dealt.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_send(blocks), "shard long, block long, pieces binary")
    )
    found = sent.groupBy("shard").applyInArrow(_sort, "shard long, block long, found binary")
    told = found.withColumn("anchors", F.lit(None).cast("binary")).unionByName(
        answers.toDF("shard", "block", "anchors"), allowMissingColumns=True
    )
    schema = StructType(
        [StructField(id_col, docs.schema[id_col].dataType)]
        + [StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
        + [StructField("kept_sha256", StringType())]
    )
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_finish(blocks, to_arrow_schema(schema)), schema)
