"""Readers and writers: source tables, lake paths, JDBC, SQL texts, catalog
tables and table-metadata inspection."""
