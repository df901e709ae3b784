"""DataFrame transforms: aggregates, joins, projections and incremental-load logic."""
