"""Ranked search against a plain scorer that reads one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from lakestrata.llm import ranking
from lakestrata.llm.queries import best_documents_of_items
from lakestrata.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs: list[tuple], items: list[tuple], depth: int = 10) -> set[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs]
    texts, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, found in wanted.items():
        weight = {t: floor(1000 * log((2 * texts + 2) / (2 * held[t] + 1))) for t in found}
        scored = []
        for doc, bag in bags:
            m = 10 + (90 * bag.total() * texts) // max(length, 1)
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, w in weight.items() if t in bag)
            scored.append((-score, doc is None, doc))
        best = sorted(s for s in scored if s[0] < 0)[:depth]
        rows |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)}
    return rows


def found(docs, items, **settings) -> list[tuple]:
    return [tuple(r) for r in rank_documents(docs, items, **settings).select("item_id", "rank", "doc_id", "score").collect()]


@pytest.mark.parametrize("block_terms", [ranking.BLOCK_TERMS, 20])
def test_ranks_follow_brute_force(docs_of, spark, block_terms, monkeypatch):
    monkeypatch.setattr(ranking, "_CELLS", 50)
    rng = random.Random(4)
    words = [*"abcdefgh", "É", "é", "A1", "naïve", "日本", "x\x7fy", "ß"]
    texts = ["".join(w + rng.choice(" \n-_,") for w in rng.choices(words, k=rng.randrange(0, 12))) for _ in range(300)]
    # many copies, in an order unlike that of their ids
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(i, "a b b É") for i in range(400, 440)]
    docs += [(None, "a b b É"), (None, None), (7, None), (8, ""), (9, " \n ")]
    items = [(i, " ".join(rng.choices(words, k=4))) for i in range(12)] + [(3, "naïve"), (None, "b"), (20, None), (21, "?"), (22, "unknown")]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = found(docs_of(docs), table, block_terms=block_terms)
    assert len(rows) == len({*rows}) and {*rows} == plain(docs, items)


def test_tables_without_rows_or_terms(docs_of, spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert found(docs_of([]), items) == found(docs_of([(1, None), (2, "c")]), items) == []
    assert found(docs_of([(1, "a")]), items.limit(0)) == []
    # of two equal documents, each takes a place of its own
    assert sorted(r[:3] for r in found(docs_of([(1, "a"), (1, "a"), (2, "c"), (3, "d")]), items)) == [(1, 1, 1), (1, 2, 1)]


def test_long_texts_are_counted_in_stretches(monkeypatch):
    text = "Ab  c-é " * 50
    whole = ranking.term_counts(text)
    monkeypatch.setattr(ranking, "_STRETCH", 7)
    assert ranking.term_counts(text) == whole == {b"ab": 50, b"c": 50, "é".encode(): 50}


def test_query_ranks_the_whole_table(spark, sf_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*columns).collect()]
    rows = best_documents_of_items(spark, sf_dir)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in rows.collect()} == plain(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
