"""Column expressions: ratios, clamps, maps, encodings and probability-vector algebra."""
