"""Each stage of the corpus pipeline on small made-up tables with nulls,
repeated rows, ties and columns named like those that stages add."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline as P
from tests.llm.conftest import ODD

COLUMNS = "doc_id long, text string, lang string, n_chars long, _key string, _text string, row string"


@pytest.fixture
def run(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def stage(function, rows):
        docs = spark.createDataFrame([(i, t, "en", -1, "k", "t", "r") for i, t in rows], COLUMNS)
        found = function(spark, docs, folder)
        if function is not P.encode:
            assert found.columns == docs.columns
            assert all((r._key, r._text, r.row) == ("k", "t", "r") for r in found.collect())
        return sorted(((r.doc_id, r[1]) for r in found.collect()), key=str)

    return stage


def by_text(rows):
    return sorted(rows, key=str)


def test_languages(run):
    known = [(i, "plain words of one language here") for i in range(20)]
    assert run(P.keep_known_languages, known + [(30, None), (31, ""), (32, "123 !")]) == by_text(known)


def test_near_duplicates(run):
    copies = [(None, "one two three four"), (7, "one two three four"), (5, "one two three four"), (5, "one two three four")]
    rows = copies + [(None, None), (9, ""), (None, "nothing else is like this text"), (3, "five six seven eight nine")]
    left = [(3, "five six seven eight nine"), (5, "one two three four"), (9, ""), (None, "nothing else is like this text")]
    assert run(P.keep_one_of_each_group, rows) == by_text(left)


def test_benchmark(run):
    held = "so alpha beta gamma delta epsilon zeta eta theta iota kappa it is"
    assert run(P.drop_benchmark_documents, ODD + [(20, held), (20, held), (None, held)]) == by_text(ODD)


def test_secrets(run):
    rows = run(P.blank_secrets, ODD + [(20, "password = hunter22 é")])
    assert rows == by_text([(i, t or "") for i, t in ODD] + [(20, "[secret] é")])


def test_tokens(run):
    assert [(i, n > 0) for i, n in run(P.encode, ODD)] == [(i, bool((t or "").strip())) for i, t in by_text(ODD)]


@pytest.mark.parametrize("stage", [function for _, function in P.STAGES])
def test_empty_tables(run, stage):
    assert run(stage, []) == []
