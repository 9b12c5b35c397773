"""Column builders: text parsing, grid ratios, calendar encodings, quantiles."""
