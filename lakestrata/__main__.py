"""Command line: run the layered load or one of its stages for an as-of date.

    spark-submit --py-files lakestrata.zip -m lakestrata medallion \\
        --source /data/rentals --layers /lake/rentals --as-of 2005-08-24

``--source`` is the folder of source tables, or a JDBC URL from which bronze
is read in parallel ranges of the rental date.  ``--layers`` is the folder under
which bronze, silver and gold are stored.  The gold table is published to
``--jdbc-url`` when given.  Stages run in order and the first failure stops
the run with a non-zero exit status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from lakestrata.plans import medallion as M
from lakestrata.plans.incremental import IncrementalBronze
from lakestrata.session import build_session
from lakestrata.sources.tables import read_tables

STAGES = ("medallion", "bronze", "silver", "gold", "incremental")


def parse_args(argv: list[str]) -> argparse.Namespace:
    """The command's stage and options."""
    parser = argparse.ArgumentParser(prog="lakestrata", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=STAGES)
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet, or a JDBC URL")
    parser.add_argument("--read-partitions", type=int, default=5, help="parallel reads from a JDBC source")
    parser.add_argument("--whole-last-day", action="store_true", help="take in all of the as-of day from a JDBC source")
    parser.add_argument("--layers", required=True, help="folder for bronze, silver and gold")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=M.DEFAULT_AS_OF)
    parser.add_argument("--lookback-days", type=int, default=M.DEFAULT_LOOKBACK_DAYS)
    parser.add_argument("--cutoff-year", type=int, default=None)
    parser.add_argument("--jdbc-url", default=None, help="database that receives gold")
    parser.add_argument("--jdbc-table", default=M.GOLD_TABLE)
    parser.add_argument("--master", default=None, help="Spark master when not submitted")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the chosen stage; returns the exit status."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    paths = M.LayerPaths.under(args.layers)
    database = M.DatabaseTarget(url=args.jdbc_url, table=args.jdbc_table) if args.jdbc_url else None
    if args.stage == "incremental":
        IncrementalBronze(spark, args.layers).run(read_tables(spark, args.source))
        return 0
    if args.stage in ("medallion", "bronze"):
        if args.source.startswith("jdbc:"):
            M.run_bronze_from_database(
                spark, args.source, paths, args.as_of, args.lookback_days, args.read_partitions, args.whole_last_day
            )
        else:
            M.run_bronze(spark, read_tables(spark, args.source), paths, args.as_of, args.lookback_days)
    if args.stage in ("medallion", "silver"):
        M.run_silver(spark, paths, args.as_of, args.cutoff_year)
    if args.stage in ("medallion", "gold"):
        M.run_gold(spark, paths, database)
    return 0


def build_session_from_submit():
    """The session ``spark-submit`` configured (master, resources, storage)."""
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("lakestrata").getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
