"""Column expressions: scores, vote deltas, calendar dimensions and time grains."""
