"""DataFrame-to-DataFrame operators: grading, statistics, reports' parts, checks, orderings and models."""
