"""DataFrame operators: cleaning, pivots, joins, positional windows, reports."""
