"""Put records into shards of nearly equal size.

Records are ordered by a key: the hash of their text, then their id, so copies
of a text lie side by side but can still be told apart.  A sample that favours
large records gives the quantiles of size over that order.  These splitters
cut the order into many small ranges; a range that comes out overfull is cut
again by a denser sample of its own.  Neighbouring ranges then fill one shard
after another.  Only ids, hashes and sizes are sorted, never the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcycle.llm.shared import keep

# Ranges that the order is first cut into, and sampled keys per range.
RANGES = 2048
SAMPLED_PER_RANGE = 16
# A range of over this many times the mean size is cut again.
OVERFULL = 3.0


def _sampled(keys: DataFrame, expected: int, total: int) -> DataFrame:
    """Keys drawn with a chance in proportion to their size, with how many draws each stands for.

    The draw is a hash of the record, so a task that runs again draws the same.
    """
    draws = F.col("size") * (expected / max(total, 1))
    chance = F.pmod(F.xxhash64("id", "text_key", F.lit(expected)), F.lit(1 << 30)) / float(1 << 30)
    return (keys.withColumn("draws", (F.floor(draws) + (chance < draws - F.floor(draws)).cast("int")))
            .filter("draws > 0"))


def _quantiles(sample: list, ranges: int) -> list[tuple[int, int]]:
    """Keys that cut the sampled draws into `ranges` equal parts."""
    sample = sorted((r.text_key, r.id, r.draws) for r in sample)
    if not sample:
        return []
    sums = np.cumsum([draws for _, _, draws in sample])
    cuts = np.searchsorted(sums, np.arange(1, ranges) * (sums[-1] / ranges), "left")
    return [sample[i][:2] for i in np.unique(cuts)]


def _ranged(keys: DataFrame, splitters: list[tuple[int, int]]) -> DataFrame:
    """Add `range`, the number of splitters below a record's key."""
    hashes = np.array([h for h, _ in splitters], np.int64)
    ids = np.array([i for _, i in splitters], np.int64)

    @F.pandas_udf("int")
    def below(text_key: pd.Series, record_id: pd.Series) -> pd.Series:
        key, record = text_key.to_numpy(np.int64), record_id.to_numpy(np.int64)
        place = np.searchsorted(hashes, key, "left")
        end = np.searchsorted(hashes, key, "right")
        for a, b in {*zip(place[place < end], end[place < end])}:  # splitters inside copies of a text
            same = place == a
            same &= end == b
            place[same] = a + np.searchsorted(ids[a:b], record[same], "left")
        return pd.Series(place.astype(np.int32))

    return keys.withColumn("range", below("text_key", "id"))


def _cut(keys: DataFrame, ranges: int) -> tuple[DataFrame, list]:
    """`keys` with their range, and each range's number, size and count, in order."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = _quantiles(_sampled(keys, ranges * SAMPLED_PER_RANGE, total).collect(), ranges)
    for attempt in range(1, 4):
        ranged = _ranged(keys, splitters)
        filled = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("id").alias("n"),
                                             F.max("size").alias("largest")).orderBy("range").collect()
        overfull = [r.range for r in filled
                    if r.n > 1 and r["size"] > max(OVERFULL * total / ranges, 1.5 * r.largest)]
        if not overfull:
            break
        dense = _sampled(ranged.filter(F.col("range").isin(overfull)),
                         ranges * SAMPLED_PER_RANGE * 8 ** attempt, total)
        again = {}
        for row in dense.collect():
            again.setdefault(row.range, []).append(row)
        for number, sample in again.items():
            parts = 2 * round(sum(r.draws for r in sample) / (SAMPLED_PER_RANGE * 8 ** attempt)) + 1
            splitters += _quantiles(sample, parts)
        splitters = sorted({*splitters})
    return ranged, filled


def assign_shards(docs: DataFrame, shards: int = 8, ranges: int = RANGES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's UTF-8 bytes plus 1, so a null or empty text has size 1.
    Shards differ in size by about one range (1 / `ranges` of all bytes) or one
    record, whichever is more.  `slot` counts a shard's records from 0 without
    gaps.  Copies of a text are neighbours, in one shard or around its edge.
    Ids are whole numbers; rows without an id, and rows that repeat one, are
    records like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = keep(docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key")))
    ranged, filled = _cut(keys, ranges)

    total, done, begun = sum(r["size"] for r in filled), 0, {}
    places = []
    for r in filled:  # as many rows as there are ranges
        shard = min(shards - 1, (2 * done + r["size"]) * shards // (2 * max(total, 1)))
        places.append((r.range, shard, begun.get(shard, 0)))
        begun[shard] = begun.get(shard, 0) + r.n
        done += r["size"]
    starts = docs.sparkSession.createDataFrame(places, "range int, shard int, start long")
    order = Window.partitionBy("range").orderBy("text_key", "id")
    return (ranged.join(F.broadcast(starts), "range")
            .withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
            .select(F.col("doc").alias(id_col), "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write `docs` as one folder of Parquet files per shard, each file in slot order.

    Ids must be unique and not null, since they join records to their places.
    """
    placed = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    files = (placed.withColumn("part", F.expr("slot div 100000")).repartition("shard", "part")
             .sortWithinPartitions("shard", "slot").drop("part"))
    files.write.partitionBy("shard").parquet(path)
