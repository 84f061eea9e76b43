"""DataFrame-to-DataFrame operators: versions, dissolve, joins, keys, statistics, history."""
