"""Whole jobs: the medallion layers, reports, incremental loads and the
entry points that bind them to a source folder."""
