"""Operators that learn or search approximately: held-out accuracy and recall."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revcycle.llm import neighbours
from revcycle.llm.language import label_languages, learn_languages
from revcycle.llm.neighbours import nearest
from revcycle.llm.quality import learn_quality, score_quality

# Invented words of two invented languages.
PARTS = {"aa": ["ka", "ko", "tu", "mi", "ra"], "bb": ["sch", "ei", "ung", "pf", "er"]}


def invent(rng, language, words):
    return " ".join("".join(rng.choice(PARTS[language], rng.integers(1, 4))) for _ in range(words))


def test_languages_on_unseen_and_mixed_texts(spark):
    rng = np.random.default_rng(0)
    rows = [(i, invent(rng, lang, 40), lang) for i in range(120) for lang in [["aa", "bb"][i % 2]]]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 + 3 €", "bb"), (None, "ka ko", "aa")]
    field = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, invent(rng, lang, 15), lang) for i in range(40) for lang in [["aa", "bb"][i % 2]]]
    tests += [(50, None, "und"), (51, "12 + 3 €", "und"), (52, "", "und"),
              (53, invent(rng, "aa", 300) + " " + invent(rng, "bb", 100), "aa")]
    got = label_languages(spark.createDataFrame(tests, "doc_id long, text string, lang string"), field).collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) == 1.0
    assert all(0 <= r.score <= 1 for r in got)
    mixed = next(r for r in got if r.doc_id == 53)
    assert abs(mixed.lang_words["aa"] - 300) < 10  # words are told apart inside one text


def test_quality_without_labels_for_bad_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, invent(rng, "aa", 60) if i % 4 else "BUY NOW!!! " * 40, int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    trusted = docs.filter("good = 1 and doc_id < 300").select(F.col("doc_id").alias("id"))
    model = learn_quality(docs.filter("doc_id < 400"), trusted)
    unseen = docs.filter("doc_id >= 400").union(spark.createDataFrame([(1000, None, 0), (1001, "", 0)], docs.schema))
    got = score_quality(unseen, model).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.good) for r in got if r.doc_id < 1000]) > 0.97
    assert 0.6 < model.prior < 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(3000, 16)).astype(np.float32)
    good[10] = good[11] = good[0]  # ties
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [1.0, None] * 8, [1.0] * 3, [math.inf] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(9000 + 50 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 50 == 0).collect()
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        best = np.lexsort((np.arange(3000), -near))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(near[r.vec_id], abs=1e-12) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert len(got) == 300 and hits >= 0.95 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: (r.query_id, r.rank))[:2]] == [10, 11]


def test_search_widens_until_it_finds_enough(spark, monkeypatch):
    """Vectors without any structure, blocks as small against the table as in a large one, and narrow walks."""
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    rows = np.random.default_rng(4).normal(size=(2500, 48))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 25 == 0, pool=5).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit[::25] @ unit.T
    near[np.arange(100), np.arange(0, 2500, 25)] = -2
    true = {(25 * q, int(b)) for q, best in enumerate(np.argsort(-near, axis=1)[:, :5]) for b in best}
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_nothing_to_search_or_learn(spark):
    table = spark.createDataFrame([(50, None)], "vec_id long, embedding array<float>")
    assert nearest(table, F.lit(True)).count() == 0
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    model = learn_quality(docs.limit(0), docs.limit(0).select(F.col("doc_id").alias("id")))
    assert score_quality(docs, model).first().score == 0.5
    field = learn_languages(docs.limit(0).withColumn("lang", F.lit("x")))
    assert label_languages(docs, field).first().lang_pred == "und"


def test_search_over_many_segments_takes_few_jobs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_SEGMENT", 400, raising=False)
    rows = np.random.default_rng(6).normal(size=(3000, 32))
    rows[100:160] = rows[7]  # more equal vectors than a result has room for
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("nearest", "nearest")
    got = nearest(table, F.col("vec_id") % 50 == 0).collect()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("nearest")) < 15
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 100] == [7, 101, 102, 103, 104]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(60), np.arange(0, 3000, 50)] = -2
    fifth = np.sort(near, axis=1)[:, -5]
    assert len(got) == 300 and sum(r.score >= fifth[r.query_id // 50] - 1e-9 for r in got) >= 0.9 * 300
