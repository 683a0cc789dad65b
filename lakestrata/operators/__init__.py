"""DataFrame -> DataFrame operators: versions, joins, filters, expressions,
contracts, profiles, sketches and merges."""
