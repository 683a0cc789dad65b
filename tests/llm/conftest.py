"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.conftest import spark

#: Made-up texts with odd rows: null, empty, white space, repeated, without an id.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "Plain words here."), (4, "Plain words here."), (None, "Plain words here.")]


@pytest.fixture
def docs_of(spark):
    """Documents from (id, text) pairs, with columns whose names the results
    also use."""

    def build(rows) -> DataFrame:
        full = [(i, t, "en", -1, "x") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, score int, n_tokens string")

    return build
