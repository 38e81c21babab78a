"""Exact ranks without sorting all rows of a group in one task.

Rows with equal values share a rank, so ranks follow from how many rows have
each value.  Only these counts are ordered, and each row then looks its rank up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whole-number values are ordered in blocks of this many neighbouring values, one task each.
BLOCK = 100_000


def _null_safe(left: DataFrame, right: DataFrame, keys: dict[str, str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[v]) for k, v in keys.items()])


def competition_ranks(df: DataFrame, groups: list[str], orders: dict[str, tuple[str, bool]], size: str) -> DataFrame:
    """Add standard competition ranks within `groups` (ties share a rank, then a gap) and the group's `size`.

    `orders` maps a new rank column to the column it orders and whether the
    greatest value comes first; NULL comes last.  The columns should have few
    distinct values per group next to its rows, such as rounded rates or counts.
    """
    for name, (value, descending) in orders.items():
        by_value = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
        in_group = Window.partitionBy(*groups)
        order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
        before = in_group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ranks = by_value.select(*[F.col(c).alias(f"_{c}") for c in [*groups, value]],
                                (1 + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("bigint").alias(name),
                                F.sum("_n").over(in_group).cast("bigint").alias("_size"))
        keys = {c: f"_{c}" for c in [*groups, value]}
        df = df.join(ranks, _null_safe(df, ranks, keys)).withColumn(size, F.col("_size")).drop(*keys.values(), "_size")
    return df


def ranks_and_running_totals(df: DataFrame, value: str, rank: str, running: str, total: str) -> DataFrame:
    """Rank all rows by a whole-number column, greatest first, with the column's running total up to
    and including each rank, and its total.

    Distinct values are ordered in blocks of `BLOCK` neighbouring values, however
    many rows have them; what lies in greater blocks is carried over.
    """
    per_value = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_value", "_n", (F.col("_value").cast("decimal(20,0)") * F.col("_n")).cast("decimal(38,0)").alias("_sum"),
        F.floor(F.col("_value") / BLOCK).alias("_block"))
    # One row per block; so few rows are ordered in one task.
    blocks = per_value.groupBy("_block").agg(F.sum("_n").alias("_n"), F.sum("_sum").cast("decimal(38,0)").alias("_sum"))
    greater = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.coalesce(F.sum("_n").over(greater), F.lit(0)).alias("_carried_n"),
                           F.coalesce(F.sum("_sum").over(greater), F.lit(0)).cast("decimal(38,0)").alias("_carried"),
                           F.sum("_sum").over(Window.partitionBy()).cast("decimal(38,0)").alias(total))
    in_block = Window.partitionBy("_block").orderBy(F.desc("_value"))
    ranked = per_value.join(blocks, "_block").select(
        "_value", total,
        (1 + F.col("_carried_n") + F.coalesce(F.sum("_n").over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0))).cast("bigint").alias(rank),
        (F.col("_carried") + F.sum("_sum").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
        .cast("decimal(38,0)").alias(running))
    return df.join(ranked, F.col(value) == F.col("_value")).drop("_value")
