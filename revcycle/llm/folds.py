"""Split documents into folds for learning and for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id (as text) falls into one of `folds`; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, most: int) -> DataFrame:
    """At most `most` rows of each class, the same ones in every run."""
    # Rows with the least hashes are taken.  How many a class has tells below which hash they lie, give or
    # take chance, so one task never receives many more rows of a class than it keeps.
    sizes = rows.groupBy(F.col(class_col).alias("__class")).agg(F.count(F.lit(1)).alias("__size"))
    place = F.xxhash64(id_col) / float(1 << 64) + 0.5
    enough = most + 8 * most ** 0.5 + 50
    rows = (rows.join(sizes, F.col(class_col).eqNullSafe(F.col("__class")))
            .filter(place * F.col("__size") <= enough).drop("__class", "__size"))
    order = Window.partitionBy(class_col).orderBy(F.xxhash64(id_col), id_col)
    return rows.withColumn("__n", F.row_number().over(order)).filter(F.col("__n") <= most).drop("__n")


def sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most `most` rows, the same ones in every run; each task passes on no more than that."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(most)
