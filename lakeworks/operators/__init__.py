"""DataFrame-to-DataFrame operators: deduplication, statistics, cleaning, joins, profiling."""
