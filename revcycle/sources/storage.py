"""Writing, versioning and describing stored tables.

Tables are Parquet folders.  A versioned table keeps what each change wrote as
one part, a ``snapshot_id`` partition.  Its commit log (``<path>/_snapshots``,
one small row per version) says which parts make up a version, what kind of
change made it, and when.  An append adds a part, a change to some months
replaces only these months of older parts, and a restore writes no data at all.
Reading a version is a partition-pruned filter; nothing is ever overwritten
while it is read.

A version counts only once its log row is written, after its data.  A write
that dies halfway therefore never becomes visible, and retrying it replaces
only that part.  Finding the newest version reads the log, not the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

SNAPSHOT_COL = "snapshot_id"


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Shuffle rows by the partition columns before a partitioned write, letting
    adaptive execution split large values and merge small ones, so each
    partition folder gets a few well-sized files instead of one per task."""
    return df.hint("rebalance", *partition_by)


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at `path` with `df` (overwrite, never append)."""
    if partition_by:
        df.transform(_balanced, partition_by).write.mode("overwrite") \
            .partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the schema and column order of `like`."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite `path` with `df` and return the stored table.

    Reading the written files back also cuts the lineage, so later steps do
    not recompute the inputs (and survive losing the executors that built them).
    """
    write_overwrite(df, path, partition_by)
    return read_back(spark, path, df)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


class Part(NamedTuple):
    """What one change wrote, without the slices that later changes replaced."""

    part: int
    without: tuple[str, ...] = ()


_LOG = ("snapshot_id bigint, operation string, committed_at timestamp, slice_by string, "
        "parts array<struct<part: bigint, without: array<string>>>")


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_snapshots"


def _log(spark: SparkSession, path: str) -> list:
    """The log rows of a versioned table, oldest first; none if there is no table."""
    try:
        return spark.read.schema(_LOG).parquet(_log_path(path)).orderBy(SNAPSHOT_COL).collect()
    except AnalysisException:
        return []


def _commit(spark: SparkSession, path: str, snapshot_id: int, operation: str, parts: Iterable[Part],
            slice_by: str | None) -> None:
    last = max((r.committed_at for r in _log(spark, path)), default=None)
    row = [(snapshot_id, operation, None, slice_by, [(p.part, list(p.without)) for p in parts])]
    # A clock set back does not put a version before its predecessor.
    now = F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp"))
    (spark.createDataFrame(row, _LOG).withColumn("committed_at", now).coalesce(1)
     .write.mode("append").parquet(_log_path(path)))


def write_snapshot(df: DataFrame, path: str, snapshot_id: int, operation: str = "write",
                   keep: Iterable[Part] = (), slice_by: str | None = None) -> None:
    """Add version `snapshot_id` to the versioned table at `path`: `df` and the parts `keep`.

    The data replaces whatever an earlier, unfinished attempt left in that
    version's part; the version becomes visible when its log row is written.
    A committed version is never replaced.  With `slice_by`, a column such as
    the service month, the part gets one folder per value.
    """
    spark = df.sparkSession
    if snapshot_id in {r[SNAPSHOT_COL] for r in _log(spark, path)}:
        raise ValueError(f"snapshot {snapshot_id} already exists in {path}")
    if slice_by:
        df = _balanced(df, [slice_by])
    (df.withColumn(SNAPSHOT_COL, F.lit(snapshot_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SNAPSHOT_COL, *([slice_by] if slice_by else [])).parquet(path))
    _commit(spark, path, snapshot_id, operation, [*keep, Part(snapshot_id)], slice_by)


def snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """The committed snapshot ids of a versioned table, oldest first.

    Raises AnalysisException when the table has no snapshot at all.
    """
    ids = [int(r[SNAPSHOT_COL]) for r in _log(spark, path)]
    if not ids:
        raise AnalysisException(f"no committed snapshot in {path}")
    return ids


def snapshot_parts(spark: SparkSession, path: str, snapshot_id: int, replaced: Iterable = ()) -> list[Part]:
    """The parts of a version, without the slices `replaced` (values of the slice column)."""
    row = next(r for r in _log(spark, path) if r[SNAPSHOT_COL] == snapshot_id)
    gone = {_slice_name(v) for v in replaced}
    return [Part(p.part, tuple(sorted(gone.union(p.without)))) for p in row.parts]


def _slice_name(value) -> str:
    return "" if value is None else str(value)


def read_snapshot(spark: SparkSession, path: str, schema: StructType,
                  snapshot_id: int | None = None) -> DataFrame:
    """One version of a versioned table (the newest when `snapshot_id` is None)."""
    log = {r[SNAPSHOT_COL]: r for r in _log(spark, path)}
    if not log:
        raise AnalysisException(f"no committed snapshot in {path}")
    row = log[max(log) if snapshot_id is None else snapshot_id]
    table = spark.read.schema(StructType(schema.fields + [StructField(SNAPSHOT_COL, LongType(), True)])).parquet(path)
    return table.filter(_in_parts(row.parts, row.slice_by)).select(*[f.name for f in schema.fields])


def _in_parts(parts: list, slice_by: str | None) -> Column:
    """Whether a row belongs to a version; only partition columns are used, so other folders are not read."""
    found = F.lit(False)
    whole = [p.part for p in parts if not p.without]
    if whole:
        found = F.col(SNAPSHOT_COL).isin(whole)
    for p in parts:
        if p.without:
            name = F.coalesce(F.col(slice_by).cast("string"), F.lit(""))
            found = found | ((F.col(SNAPSHOT_COL) == p.part) & ~name.isin(list(p.without)))
    return found


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version: id, operation, commit time and row count (``DESCRIBE HISTORY``).

    Rows are counted once per part and slice, and added up per version.
    """
    log = spark.read.schema(_LOG).parquet(_log_path(path))
    slice_by = next((r.slice_by for r in _log(spark, path) if r.slice_by), None)
    table = spark.read.parquet(path)
    name = F.coalesce(F.col(slice_by).cast("string"), F.lit("")) if slice_by else F.lit("")
    sizes = table.groupBy(F.col(SNAPSHOT_COL).cast("bigint").alias("part"), name.alias("slice")).agg(
        F.count(F.lit(1)).alias("n"))
    listed = log.select(SNAPSHOT_COL, "operation", "committed_at", F.inline("parts"))
    held = (listed.join(sizes, "part", "left")
            .withColumn("n", F.when(F.array_contains("without", F.col("slice")), 0).otherwise(F.col("n"))))
    return (held.groupBy(SNAPSHOT_COL, "operation", "committed_at")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count")).orderBy(SNAPSHOT_COL))


def restore_snapshot(spark: SparkSession, path: str, snapshot_id: int, new_id: int | None = None) -> int:
    """Make version `snapshot_id` the newest one again (``RESTORE``); returns its new id.  Copies no data."""
    log = {r[SNAPSHOT_COL]: r for r in _log(spark, path)}
    new_id = max(log) + 1 if new_id is None else new_id
    if new_id in log:
        raise ValueError(f"snapshot {new_id} already exists in {path}")
    old = log[snapshot_id]
    _commit(spark, path, new_id, "restore", [Part(p.part, tuple(p.without)) for p in old.parts], old.slice_by)
    return new_id


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """Rows, columns, files and bytes of the Parquet table at `path` (``DESCRIBE DETAIL``).

    Counts come from a distributed scan of the file metadata column; no data
    column is read.
    """
    table = spark.read.parquet(path)
    n_cols = len(table.columns)
    per_file = table.select("_metadata.file_path", "_metadata.file_size").groupBy(
        "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.lit(path).alias("location"),
        F.lit("parquet").alias("format"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.lit(n_cols).cast("bigint").alias("num_columns"),
        F.count(F.lit(1)).cast("bigint").alias("num_files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
    )


def _plain_number(col: str):
    """A floating-point column as plain decimal text, or with an exponent where that would lose digits."""
    text = F.col(col).try_cast("decimal(38,10)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.when(text.try_cast("double") == F.col(col), text).otherwise(F.col(col).cast("string"))


# Keep spaces at the ends of strings, as they are data.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Options to read strings as written.  An empty field is NULL in any case; naming a text that
# never occurs as the NULL value leaves the quoted empty string alone.
CSV_AS_WRITTEN = {**_KEEP_SPACES, "nullValue": "\0"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with a header line: comma separators, dot decimals,
    dates as YYYY-MM-DD, an empty string in quotes and NULL as an empty field."""
    out = df.select(*[_plain_number(f.name).alias(f.name)
                      if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
                      for f in df.schema.fields])
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").options(**_KEEP_SPACES).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with a declared schema."""
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("multiLine", True).options(**CSV_AS_WRITTEN).csv(path))


def register_namespace(spark: SparkSession, namespace: str, location: str,
                       tables: dict[str, str]) -> None:
    """Create the namespace if absent and register each Parquet folder in it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    for name, path in tables.items():
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")


def table_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table of a namespace with its row count."""
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    counts = [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
