"""Table-building transforms: bronze to silver to gold, and row-level changes."""
