"""Find credentials in texts, scanning each version of a text only once.

A text is stored in the ledger under the hash of its content, like a blob in a
version-control system.  A scan looks only at blobs that the ledger has not
seen under the current version of a rule; copies of a text, texts that did not
change and rules that did not change cost nothing.  Findings are then joined
back to every document (path, revision) that holds the blob.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.shared import shared_folder


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern` whose group `group` has `min_chars` characters or more."""

    kind: str
    pattern: str
    group: int
    min_chars: int

    @property
    def version(self) -> str:
        """Changes whenever the rule does, so that old blobs are scanned again."""
        content = f"{self.pattern}\0{self.group}\0{self.min_chars}"
        return f"{self.kind}@{zlib.crc32(content.encode()):08x}"


# In the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

_LEDGER = "blob binary, rule string, spans array<struct<start:bigint,end:bigint>>"


def blob_of(text: Column) -> Column:
    """The content address of a text; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _pieces(text: Column, rule: Rule) -> Column:
    """For each match: characters since the match before, its length, and whether it counts."""
    gaps = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    caught = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    return F.zip_with(
        F.arrays_zip(found.alias("found"), caught.alias("caught")), F.slice(gaps, 1, F.size(found)),
        lambda m, gap: F.struct(F.char_length(gap).alias("gap"), F.char_length(m["found"]).alias("size"),
                                (F.char_length(m["caught"]) >= rule.min_chars).alias("counts")))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan (blob, text, todo), where `todo` lists rule versions; one row per blob and rule.

    `spans` holds the findings in order, in characters, with the end exclusive.
    """
    none = F.array().cast("array<struct<gap:int,size:int,counts:boolean>>")
    scans = F.array(*[F.struct(
        F.lit(r.version).alias("rule"),
        F.when(F.array_contains("todo", r.version) & F.col("text").rlike(r.pattern),
               _pieces(F.col("text"), r)).otherwise(none).alias("pieces")) for r in rules])
    scanned = blobs.select("blob", F.explode(F.filter(
        scans, lambda s: F.array_contains(F.col("todo"), s["rule"]))).alias("scan"))
    walked = F.aggregate(
        "scan.pieces",
        F.struct(F.lit(0).cast("bigint").alias("at"),
                 F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["size"]).alias("at"),
            F.when(p["counts"], F.array_append(acc["spans"], F.struct(
                (acc["at"] + p["gap"]).alias("start"), (acc["at"] + p["gap"] + p["size"]).alias("end"))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return scanned.select("blob", "scan.rule", walked.alias("spans"))


class Ledger:
    """Findings per blob and rule version, kept as Parquet files under `path`.

    One writer at a time.  A failed scan adds nothing, and the next one repeats it.
    """

    def __init__(self, spark: SparkSession, path: str, rules: tuple[Rule, ...] = RULES):
        self.spark, self.path, self.rules = spark, path, rules
        self._written = False

    @classmethod
    def fresh(cls, spark: SparkSession, rules: tuple[Rule, ...] = RULES) -> Ledger:
        """An empty ledger in the folder that all executors share."""
        return cls(spark, f"{shared_folder(spark)}/secret-ledger-{uuid.uuid4().hex[:12]}", rules)

    def entries(self) -> DataFrame:
        """Everything found so far, under any version of the rules."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        exists = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)
        if not exists:
            return self.spark.createDataFrame([], _LEDGER)
        return self.spark.read.schema(_LEDGER).parquet(self.path)

    def unseen(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Each blob of `docs` that some rule has yet to see: blob, text and `todo`."""
        text = F.coalesce(F.col(text_col), F.lit(""))
        blobs = docs.select(blob_of(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
        versions = F.array(*[F.lit(r.version) for r in self.rules])
        seen = self.entries().groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))
        return (blobs.join(seen, "blob", "left").select("blob", "text", todo.alias("todo"))
                .filter(F.size("todo") > 0))

    def update(self, docs: DataFrame, text_col: str = "text") -> None:
        """Scan what is unseen in `docs` and add it, findings or none."""
        scan_blobs(self.unseen(docs, text_col), self.rules).write.mode("append").parquet(self.path)

    def findings(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of `docs`: its id, and `spans`, the findings of all rules.

        Spans are (start, kind, end) with `order`, the rule's place, in order of
        start and rule.  A text without findings, an empty or a null one has none.
        """
        ranks = F.create_map(*[F.lit(x) for i, r in enumerate(self.rules) for x in (r.version, i)])
        kinds = F.array(*[F.lit(r.kind) for r in self.rules])
        versions = [r.version for r in self.rules]
        found = (self.entries().filter(F.col("rule").isin(versions) & (F.size("spans") > 0))
                 .select("blob", ranks[F.col("rule")].alias("order"), "spans").distinct()
                 .select("blob", F.transform("spans", lambda s: F.struct(
                     s["start"].alias("start"), F.col("order").alias("order"), s["end"].alias("end"),
                     F.get(kinds, F.col("order")).alias("kind"))).alias("spans"))
                 .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
        paths = docs.select(F.col(id_col).alias(id_col), blob_of(F.col(text_col)).alias("blob"))
        none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
        return paths.join(found, "blob", "left").select(id_col, F.coalesce("spans", none).alias("spans"))
