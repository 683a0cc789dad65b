"""The command line runs the stages in order and stores every layer."""

from __future__ import annotations

import tempfile

from lakestrata.__main__ import main
from lakestrata.plans import medallion as M
from lakestrata.sources.tables import read_tables
from tests.conftest import spark_rows


def test_medallion_command(spark, sf_dir):
    layers = tempfile.mkdtemp(prefix="cli-")
    assert main(["medallion", "--source", sf_dir, "--layers", layers, "--master", "local[4]"]) == 0
    paths = M.LayerPaths.under(layers)
    stored = M.read_layer(spark, paths.gold, M.GOLD)
    expected = M.gold_frame(M.silver_frame(M.bronze_frame(read_tables(spark, sf_dir))))
    assert sorted(spark_rows(stored)) == sorted(spark_rows(expected))
