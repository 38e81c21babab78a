"""Revenue-cycle analytics for health-plan claims on Apache Spark.

The package turns raw claims, member and provider masters, appeal filings and
finance ledgers into a cleaned silver layer and gold reporting tables, and
computes denial and collection rates, receivables aging and recovery,
provider scorecards, budget variance, rolling KPIs, a metric layer,
dashboard datasets and a month-end refresh guarded by data-quality checks.

Every function takes and returns Spark DataFrames; nothing runs row by row
in Python.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
