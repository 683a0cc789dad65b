"""lakestrata: a PySpark batch and streaming toolkit for a film-rental lakehouse.

It turns the operational rental tables (rentals, payments, accounts, addresses,
cities, copies, films and categories) into bronze, silver and gold lake layers,
publishes gold to a database, and answers the operational and profiling
questions a data team asks of those tables.  Everything runs as DataFrame
plans on Spark, so the same code serves a laptop and a large cluster.

Subpackages
-----------
sources    readers and writers: source tables, lake paths, JDBC, SQL texts,
           catalog tables and table-metadata inspection
functions  column-level building blocks (predicates and column rewrites)
operators  DataFrame -> DataFrame operators (versions, joins, filters,
           profiles, sketches, merges)
plans      whole jobs: the medallion layers, reports, incremental loads
streaming  Structured Streaming jobs that land and maintain data continuously
"""

__version__ = "0.1.0"
