"""Column expressions. Each feature formula is defined once here and reused at every grain."""
