"""Reports, trends, receivables and budget analyses, the metric layer,
dashboard datasets, quality checks and the month-end refresh."""
