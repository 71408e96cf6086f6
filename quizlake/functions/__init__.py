"""Column expressions: correctness, seconds, percentages, exact rounding, topic-tag tokens."""
