"""Stream newly landed claim CSV files into a bronze landing table.

The file source lists the landing folder on each trigger and records every
file it has taken in the checkpoint's source log; the Parquet sink commits
each micro-batch in its own log.  Together they load each file exactly once,
across stops and restarts, as long as the checkpoint folder is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from revcycle.sources.schemas import CLAIMS
from revcycle.sources.storage import CSV_AS_WRITTEN

LANDING_COLUMNS = [f.name for f in CLAIMS.fields] + ["file_name"]


def landing_stream(spark: SparkSession, landing_dir: str, name_prefix: str = "",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Claim CSV files of `landing_dir` and all folders below it as a stream,
    read with the declared bronze schema (no inference; dates stay strings),
    plus the file each row came from as ``name_prefix`` + its path below
    `landing_dir`."""
    reader = (spark.readStream.schema(CLAIMS).option("header", True)
              .option("recursiveFileLookup", True).option("mode", "PERMISSIVE").option("enforceSchema", True)
              .options(**CSV_AS_WRITTEN))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(landing_dir)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    # The path is a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substr(path, F.lit(len(root.toString().rstrip("/")) + 2))
    return rows.select(*[f.name for f in CLAIMS.fields],
                       F.concat(F.lit(name_prefix), below).alias("file_name"))


def start_landing_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                         checkpoint_dir: str, name_prefix: str = "",
                         available_now: bool = True) -> StreamingQuery:
    """Start appending the landing stream to the Parquet table at `table_dir`.

    With `available_now` the query takes every file present at start and then
    stops; otherwise it keeps polling the folder.
    """
    query = (landing_stream(spark, landing_dir, name_prefix).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    query = query.trigger(availableNow=True) if available_now else query.trigger(
        processingTime="30 seconds")
    return query.start()


def ingest_available(spark: SparkSession, landing_dir: str, table_dir: str,
                     checkpoint_dir: str, name_prefix: str = "") -> None:
    """Load every file landed so far that no earlier run took, then stop."""
    q = start_landing_ingest(spark, landing_dir, table_dir, checkpoint_dir, name_prefix)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_landing_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landing table as committed by the stream's sink."""
    schema = StructType(CLAIMS.fields + [StructField("file_name", StringType(), True)])
    return spark.read.schema(schema).parquet(table_dir).select(*LANDING_COLUMNS)
