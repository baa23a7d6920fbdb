"""DataFrame operators: pairs, frequency tables, running counts, the greedy fit, scoring and transforms."""
