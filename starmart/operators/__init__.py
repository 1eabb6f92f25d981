"""Generic table operators: filters, deduplication and merge rules, joins, top-k, ordered comparisons,
counts, data-quality checks, sinks and table lifecycle."""
