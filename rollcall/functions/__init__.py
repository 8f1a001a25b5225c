"""Column builders: decoding, flags, row sums, composite scores and ratio policies."""
