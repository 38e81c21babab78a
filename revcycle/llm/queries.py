"""Corpus jobs: each takes a session and the folder of the tables, and returns its result.

Tables are `<folder>/<name>.parquet`.  Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names.  Results carry ids and
digests; the operators behind them return texts, spans and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm import (decontaminate, divergence, jaccard, language, line_dedup, merkle, neighbours, quality,
                          secret_scan, shards, token_codec, token_count, warc)
from revcycle.llm.folds import in_fold
from revcycle.session import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 90 percent alike, and how many each one is alike to."""
    return jaccard.group_similar(_documents(spark, folder).select("doc_id", "text"), words=3, percent=90,
                                 count_links=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into eight shards of nearly equal bytes."""
    placed = shards.assign_shards(_documents(spark, folder), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth."""
    docs, held_out = _documents(spark, folder), in_fold("doc_id", 5, 0)
    good = spark.read.parquet(f"{folder}/labels.parquet").filter((F.col("quality") == 1) & ~held_out)
    learned = docs.select("doc_id", "text").filter(~held_out)
    model = quality.learn_quality(learned, good.select(F.col("doc_id").alias("id")))
    return quality.score_quality(docs, model, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs, held_out = _documents(spark, folder), in_fold("doc_id", 4, 2)
    field = language.learn_languages(docs.filter(~held_out))
    return language.label_languages(docs, field, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, and which exceed 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_count.count_tokens(_documents(spark, folder), path, limit=512, carry=["doc_id"])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with a word-level vocabulary, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_codec.encode_texts(_documents(spark, folder), path, carry=["doc_id"]).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, found through a new ledger of scanned texts."""
    docs = _documents(spark, folder).select("doc_id", "text")
    ledger = secret_scan.Ledger.fresh(spark)
    ledger.update(docs)
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return ledger.findings(docs).select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document has in common with the benchmark's texts."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_passages(_documents(spark, folder), benchmark, carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as a digest."""
    return line_dedup.drop_shared_lines(_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's record, read back from the archives that all pages were written to."""
    archives = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), new_run_dir(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the ten terms that mark each source most."""
    return divergence.audit_sources(_documents(spark, folder))


def tamper_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest of the dataset, tried on texts of which a third were changed.

    The change: capital letters A-Z made small where the checksum of the id is divisible by 3.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     merkle.digest(*fields[:4], lowered))
    found = merkle.build_manifest(_documents(spark, folder), fields, carry={"changed": changed})
    folded = merkle.fold(F.coalesce("changed", "leaf"), F.col("path"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
