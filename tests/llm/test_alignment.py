"""Two tokenizers aligned by stretches of text, against whole texts read by
the two libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakestrata.llm import alignment
from lakestrata.llm.alignment import PairTable, PerfectHash, align_tokenizers
from lakestrata.llm.bpe import _byte_letters
from lakestrata.llm.queries import aligned_tokenizers, tokenizer_path
from tests.llm.conftest import ODD

BYTES, PIECES = tokenizer_path(name="byte_bpe_50k.json"), tokenizer_path(name="piece_bpe_32k.model")
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def plain(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(_byte_letters())}
    counts: Counter = Counter()
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(([], []))
            continue
        i = j = ends_a = ends_b = 0
        links, groups = [], [([], [])]
        while i < len(a):
            links.append((a[i], b[j]))
            stop_a, stop_b = ends_a + len(a_bytes[i]), ends_b + len(b_bytes[j])
            if stop_a <= stop_b:
                groups[-1][0].append(a[i])
                i, ends_a = i + 1, stop_a
            if stop_b <= stop_a:
                groups[-1][1].append(b[j])
                j, ends_b = j + 1, stop_b
            if stop_a == stop_b:
                groups.append(([], []))
        found.append((links, groups[:-1]))
        counts.update({*links})
    best: dict = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return [
        (
            *[sum(len(g[side]) for g in groups) for side in (0, 1)],
            len(groups),
            len(links),
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
            ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
        )
        for links, groups in found
    ]


@pytest.mark.parametrize("piece_pairs, together", [(alignment.PIECE_PAIRS, alignment._TOGETHER), (40, 30)])
def test_alignment_follows_whole_texts(docs_of, piece_pairs, together, monkeypatch):
    monkeypatch.setattr(alignment, "_TOGETHER", together)
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    rng = random.Random(6)
    parts = [*"abcß日é😀.,'0 \t\n\r\x1c\x85\xa0　▁\x00", "  ", "\n ", " \n  ", "the", " tokenizers", "'s", " <s>", "<|endoftext|>", "ﬁ", "é"]
    texts = [t for _, t in ODD] + ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(250)]
    texts += ["no marks here " * 40, "x" * 3000, " ", "\n", " \n", "a \n"]
    rows = align_tokenizers(docs_of(enumerate(texts)), BYTES, PIECES, piece_pairs=piece_pairs).collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rows}
    expected = plain(texts)
    assert len(rows) == len(texts)
    assert [(t, found[i]) for i, t in enumerate(texts)] == [(t, e) for t, e in zip(texts, expected)]
    assert sum(e[0] > 0 for e in expected) > 100 and sum(e[0] == 0 for e in expected) > 10


def test_tables_without_tokens(docs_of):
    assert align_tokenizers(docs_of([]), BYTES, PIECES).count() == 0
    (row,) = align_tokenizers(docs_of([(None, None)]), BYTES, PIECES).collect()
    assert tuple(row) == (None, 0, 0, 0, 0, 0, 0, "")


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 48, size))
        assert sorted(PerfectHash(keys).numbers(keys)) == [*range(len(keys))]
    # pairs that were never hashed are told apart
    table = PairTable({0: np.array([5 << 32 | 1, 5 << 32 | 2])})
    table.set_counts({0: np.array([3, 3])})
    count, best = table.look_up(np.array([5 << 32 | 2, 5 << 32 | 3, 900 << 32, 5 << 32 | 1]))
    assert count.tolist() == [3, 0, 0, 3] and best.tolist() == [True, False, False, True]


def test_query_reads_the_whole_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    expected = {(i, *row[:6], digest(row[6])) for (i, _), row in zip(docs, plain([t for _, t in docs]))}
    assert {tuple(r) for r in aligned_tokenizers(spark, sf_dir).collect()} == expected


def test_stretches_read_together_have_the_ids_they_have_alone():
    rng = random.Random(5)
    with open(BYTES, encoding="utf-8") as spec, open(PIECES, "rb") as model:
        both = alignment.Vocabularies(spec.read(), model.read())
    for _ in range(50):
        texts = ["".join(rng.choices(["ab", "'s", "12", " ", "\n", ".", "é", "漢", "\x1c", "\x85"], k=12)) for _ in range(9)]
        stretches = [s for text in texts for s in alignment._STRETCH.findall(f" {text}")]
        alone = [both.first.encode_ordinary(f" {s}") for s in stretches]
        good, (counts, _), (ids, _) = both.encode(stretches)
        kept = [a for a, g in zip(alone, good.tolist()) if g]
        assert counts.tolist() == [*map(len, kept)]
        assert ids.tolist() == [i for a in kept for i in a]
