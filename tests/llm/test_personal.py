"""Personal data against plain patterns and a plain search for labels.  All
numbers and addresses are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from lakestrata.llm import personal
from lakestrata.llm.personal import ShapeLabels, find_forms, read_words, scan_personal_data
from lakestrata.llm.personal_examples import EXAMPLES
from lakestrata.llm.queries import personal_data
from tests.llm.conftest import ODD


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4)
    return total % 10 == 0


def plain_forms(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, keep) in rules.items() for m in re.finditer(pattern, text) if keep(m)]


def test_forms_follow_plain_patterns():
    rng = random.Random(8)
    parts = [*"ab1230.@-+_ ()\n%é٣", "255", "256", "007", "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "4041894974608795", "+1 (555) 010-447", "@"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(0, 14)))
        assert find_forms(text) == plain_forms(text), text


def test_long_runs_take_time_in_proportion():
    began = time.monotonic()
    for run in ("a", "1", "a@", "1.", "+1 ", "1 ", "a.", "@a", "9@-"):
        find_forms(run * 300_000)
    assert time.monotonic() - began < 30


def plain_labels(model: ShapeLabels, scores: np.ndarray) -> float:
    """The score of the best labels of one line."""
    best = scores[0]
    for row in scores[1:]:
        best = (best[:, None] + model.moves).max(0) + row
    return best.max()


def test_labels_are_the_best_of_each_line():
    model = ShapeLabels()
    rng = random.Random(9)
    parts = ["(555)", "010-4477", "555-010-4477,", "word", "Name", "UP", "DE89", "3704", "0044", "12", "QQ", "C", "219-09-9991", "--", "é1"]
    text = "\n".join(" ".join(rng.choices(parts, k=rng.randrange(0, 12))) for _ in range(500))
    words = read_words(text)
    ids = model._ids(words)
    scores = sum(t[of] for t, of in zip(model.tables, (ids, *personal._neighbours(ids, words.first)))).astype(float)
    labels = model.labels(words)
    lines = np.split(np.arange(len(ids)), np.flatnonzero(words.first)[1:])
    assert len(lines) == sum(bool(line.strip()) for line in text.split("\n"))
    for line in lines:
        found = scores[line, labels[line]].sum() + model.moves[labels[line][:-1], labels[line][1:]].sum()
        assert found == pytest.approx(plain_labels(model, scores[line]), abs=1e-3)
    assert 0.1 < (labels > 0).mean() < 0.9


def test_examples_left_out_are_found():
    """Learned from four fifths of the lines, it finds most of the rest."""
    lines = EXAMPLES.splitlines()
    right = wrong = missed = 0
    for fold in range(5):
        model = ShapeLabels("\n".join(line for i, line in enumerate(lines) if i % 5 != fold))
        for line in lines[fold::5]:
            marked = {m[1] for m in re.finditer(r"\[\w+ ([^]]*)\]", line)}
            text = re.sub(r"\[\w+ ([^]]*)\]", r"\1", line)
            found = {text[a:b] for _, a, b in model.find(text)}
            right, wrong, missed = right + len(found & marked), wrong + len(found - marked), missed + len(marked - found)
    assert right / (right + missed) > 0.6 and right / (right + wrong) > 0.8, (right, wrong, missed)


def test_scan(docs_of, monkeypatch):
    text = "é mail a.b@c.example, call (312) 555-0188 or +1 (312) 555-0188; IBAN NL91 ABNA 0417 1643 00. In 2019-2020: 15 of 300."
    for together in (personal._TOGETHER, 10):
        monkeypatch.setattr(personal, "_TOGETHER", together)
        rows = scan_personal_data(docs_of(ODD + [(10, text), (11, f"one\n\n{text}\n"), (12, "x" * 5000)])).collect()
        found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows}
        assert len(rows) == len(ODD) + 3 and all(not spans for i, spans in found.items() if i not in (10, 11))
        assert [(k, text[a:b]) for k, a, b in found[10]] == [
            ("email", "a.b@c.example"),
            ("phone", "+1 (312) 555-0188"),
            ("bank_account", "NL91 ABNA 0417 1643 00"),
            ("local_phone", "(312) 555-0188"),
        ]
        assert found[11] == [(k, a + 5, b + 5) for k, a, b in found[10]]
    assert scan_personal_data(docs_of([])).count() == 0


def test_query_reads_the_whole_table(spark, sf_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = personal_data(spark, sf_dir).collect()
    assert {r.doc_id for r in rows} == {*docs} and len(rows) == len(docs)
    for row in rows:
        base = plain_forms(docs[row.doc_id])
        shown = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert row.base_sha256 == hashlib.sha256(shown.encode()).hexdigest() and row.spans.startswith(shown)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in base) for kind in personal.FORMS]
