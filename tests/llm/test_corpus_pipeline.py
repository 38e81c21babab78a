"""Stages of the corpus pipeline lose no document that has no copy."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import (encode, identify_languages, remove_benchmark_texts, remove_near_duplicates, remove_shared_lines,
                             run)


def test_one_row_stays_of_each_group(make_docs):
    """Ids that are missing, or occur with several texts."""
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (None, a + " more"), (4, None), (5, "")]
    left = remove_near_duplicates(None, make_docs(rows), "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in left)) == [(0, d), (1, a), (2, b), (3, c), (4, ""), (5, "")]


def test_documents_stay_where_no_language_is_known(make_docs):
    docs = make_docs([(1, "some words"), (2, "12 + 3"), (3, None), (4, "中文")]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted((r.doc_id, r.lang) for r in identify_languages(None, docs, "").collect()) == [(1, None), (4, None)]


CLASHING = ["lang_pred", "score", "lang_words", "n_lines", "n_dropped", "row", "n_words", "items", "hit_words", "contaminated"]


def test_documents_keep_their_own_columns(spark, make_docs, tmp_path):
    """Columns that have the names of an operator's results come out of every stage as they were."""
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in ("wort", "word", "mot")]
    passage = " ".join(f"question{k}" for k in range(20))
    docs = make_docs([*enumerate(texts), (7, passage), (8, None)]).drop("n_lines", "score")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} of "), "doc_id") for name in CLASHING}).withColumn(
        "n_chars", F.char_length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (identify_languages, remove_shared_lines, remove_near_duplicates, remove_benchmark_texts):
        docs = stage(spark, docs, str(tmp_path))
        rows = docs.collect()
        assert all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in CLASHING)
    assert sorted(r.doc_id for r in rows) == [0, 1, 2]
    assert {r.doc_id: r.n_tokens for r in run(spark, str(tmp_path)).collect()} == {
        r.doc_id: r.n_tokens for r in encode(spark, docs, str(tmp_path)).collect()}
