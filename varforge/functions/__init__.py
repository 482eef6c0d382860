"""Column-level building blocks: keyed draws, epochs, numeric rules, text rules."""
