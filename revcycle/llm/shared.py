"""Cut a plan's lineage in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.session import shared_dir

# Ids that one broadcast may hold, at 8 bytes each and some overhead.
BROADCAST_IDS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; an error where the session names no shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def keep(df: DataFrame) -> DataFrame:
    """Compute `df` once; later steps read it back, also after executors are lost.

    Partitions and the order of their rows stay.  Suits plans that end in a
    shuffle; the last stage before a checkpoint runs twice.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as a new table in the shared folder and read it back.

    Runs every stage once, and later steps read only the columns they use.
    """
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_IDS) -> DataFrame:
    """`df` marked for a broadcast if it has at most `rows` rows; else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def rows_with_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `df` whose id is in `ids` (one column `id`, already computed).

    With `how="left_anti"`, the others.  Up to `BROADCAST_IDS` ids go to every task, so that `df` stays where it is;
    more are joined by a shuffle.
    """
    ids = small(ids.withColumnRenamed("id", "__id"))
    return df.join(ids, F.col(id_col) == F.col("__id"), how)
