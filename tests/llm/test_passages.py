"""Suffix arrays and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import zstandard

from lakestrata.llm import passages
from lakestrata.llm.passages import remove_repeated_passages, suffix_array
from tests.llm.conftest import ODD


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(60):
        letters = rng.choice([1, 2, 20])
        s = np.array([rng.randint(1, letters) for _ in range(rng.randint(2, 150))])
        assert suffix_array(s, 1000).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


def test_repeated_passages(docs_of):
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choices("abcdefgh éß", k=n))
    shared = [prose(n) for n in (49, 50, 51, 120, 400)] + ["ab" * 80, "a" * 90]
    rows = [(i, prose(30) + "".join(rng.choice(shared) + prose(rng.choice([0, 5, 40])) for _ in range(4))) for i in range(60)]
    rows += [(100 + i, rows[i][1][:-7] + "z") for i in range(20)] + [(200, rows[0][1]), (201, "b" * 49), (202, "b" * 49)]
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs_of(rows)).collect()}
    seen: set[bytes] = set()
    for number, text in sorted(rows):
        data = text.encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = [any(own[j] in seen for j in range(max(0, i - 49), min(i + 1, len(own)))) for i in range(len(data))]
        seen.update(own)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
        assert found[number] == (len(data), sum(gone), runs, kept)


def test_varied_text_around_one_anchor_is_sorted_in_bounded_parts(monkeypatch):
    rng = random.Random(3)
    sides = ["".join(rng.choices("ab", k=34)) for _ in range(12)]
    pieces = set()
    for anchor, number in (("one sixteen char", 300), ("two sixteen char", 15), ("six sixteen char", 12)):
        for _ in range(number):
            (a, b, c, d), i, j = rng.choices(sides, k=4), rng.randrange(35), rng.randrange(35)
            pieces.add((a[:i] + b[i:] + anchor + c[:j] + d[j:]).encode())
    pieces = sorted(pieces, key=lambda p: p[::-1])
    docs = [rng.randrange(100) for _ in pieces]
    packed = zstandard.compress(np.array(docs).tobytes() + b"".join(pieces))
    sizes, sort = [], passages.earlier_strings
    monkeypatch.setattr(passages, "SORTED_PIECES", 20)
    monkeypatch.setattr(passages, "earlier_strings", lambda part, docs: sizes.append(len(part)) or sort(part, docs))
    told = passages._sort(pa.table({"shard": [0], "block": [0], "pieces": [packed]}))
    found = np.frombuffer(zstandard.decompress(told.column("found")[0].as_py()), np.int64)
    least: dict[bytes, int] = {}
    for piece, doc in zip(pieces, docs):
        for k in range(35):
            least[piece[k : k + 50]] = min(doc, least.get(piece[k : k + 50], doc))
    assert found.tolist() == [sum((least[p[k : k + 50]] < d) << k for k in range(35)) for p, d in zip(pieces, docs)]
    assert sizes and max(sizes) <= 20


def test_strings_do_not_run_on_into_the_next_piece():
    rng = random.Random(4)
    a, b = (bytes(rng.choices(range(97, 123), k=84)) for _ in range(2))
    # made up to look like the end of one piece and the start of the next
    odd = a[40:] + b"\0" + b[:39]
    assert passages.earlier_strings([a, b, odd, a], np.array([0, 5, 1, 2])).tolist() == [0, 0, 0, (1 << 35) - 1]


def test_odd_texts(docs_of):
    assert sorted(r.n_bytes for r in remove_repeated_passages(docs_of(ODD)).collect()) == [0, 0, 3, 17, 17, 17]
    assert remove_repeated_passages(docs_of(ODD).limit(0)).count() == 0
