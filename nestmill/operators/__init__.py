"""DataFrame operators: unnesting, typing, keys, constraints, normalization and search."""
