"""Table operators: merges and row changes, history, quality rules, layout jobs,
access policies and surrogate keys."""
