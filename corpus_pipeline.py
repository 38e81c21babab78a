"""From raw documents to training tokens.

Each stage is a function of (spark, docs, folder), where `docs` is what the
stage before it kept and `folder` holds the tables.  All but the last return
documents with the same columns.  `run` writes every stage's result in the
folder that executors share and goes on from what it reads back, so that a
failure late in a run never repeats the stages before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.decontaminate import find_passages
from revcycle.llm.jaccard import group_similar
from revcycle.llm.language import UNKNOWN, label_languages, learn_languages
from revcycle.llm.line_dedup import drop_shared_lines
from revcycle.llm.shared import keep, rows_with_ids, shared_folder
from revcycle.llm.token_codec import encode_texts


def _packed(docs: DataFrame, *apart: str) -> DataFrame:
    """`docs` with all columns but `apart` in one column, so that no operator's own columns replace them."""
    return docs.select(*apart, F.struct(*[c for c in docs.columns if c not in apart]).alias("__other"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `docs` had before it was packed."""
    other = docs.schema["__other"].dataType.names
    return docs.select(*[F.col(f"__other.`{c}`") if c in other else F.col(c) for c in columns])


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without letters; fill in the language where none was given.

    Where no document has a language to learn from, it stays null.
    """
    field = learn_languages(docs)
    if not field.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(_packed(docs, "text", "lang"), field).filter(F.col("lang_pred") != UNKNOWN)
    return _unpacked(labelled.withColumn("lang", F.coalesce("lang", "lang_pred")), docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that three or more documents share, except from one of them."""
    cut = drop_shared_lines(_packed(docs, "doc_id", "text", "n_chars"))
    return _unpacked(cut.withColumn("n_chars", F.char_length("text").cast("long")), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of similar texts: the one with the least id, or any if none has an id.

    An id can occur with several texts, so a row is known by its id and its text.
    Rows that are equal in both are copies too.  Texts without words are in no group.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                   F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    known = docs.withColumn("__row", row)
    groups = keep(group_similar(known.select(F.col("__row").alias("row"), "text"), id_col="row").filter("n_shingles > 0")
                  .groupBy("row", "component_id").count())
    surplus = keep(groups.filter("row <> component_id").select(F.col("row").alias("id")))
    repeated = keep(groups.filter("row = component_id and count > 1").select(F.col("row").alias("id")))
    left = rows_with_ids(known, "__row", surplus, "left_anti")
    once = rows_with_ids(left, "__row", repeated, "left_anti")
    return once.union(rows_with_ids(left, "__row", repeated).dropDuplicates(["__row"])).select(docs.columns)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _unpacked(find_passages(_packed(docs, "text"), benchmark).filter("not contaminated"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(docs, tokenizer, carry=["doc_id", "lang", "source"], decode=False)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_shared_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in `folder` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
