"""Column-level building blocks: exact rounding, date parsing, measures."""
