"""Column expressions and row predicates used by the jobs."""
