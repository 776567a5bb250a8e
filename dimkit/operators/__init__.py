"""DataFrame operators: table changes, lookups, quality checks and surrogate keys."""
