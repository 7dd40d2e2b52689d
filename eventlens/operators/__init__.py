"""DataFrame operators: scans, joins, windows, timers, patterns, aggregates."""
