"""Score the quality of texts, learned from trusted good ones and unlabelled web text.

Bad text is hard to collect and label fairly, so the classifier never sees a
label for it.  It learns from texts trusted to be good and from unlabelled
texts, of which an unknown share is good too.  That share is estimated first.
The risk of calling an unlabelled text bad, less the part that good texts have
in it, stands in for the risk on bad texts.  It can't truly be negative, so a
batch that makes it so pushes the other way instead of fitting the noise.

Texts are described by their form (kinds of characters, lengths and repetition
of words), each measure cut into ranges with a weight of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.folds import sample
from revcycle.llm.shared import keep, rows_with_ids
from revcycle.llm.words import SPACED, annotate, find_words, text_slices

# Texts that training looks at, at most: trusted ones, and unlabelled ones.
TRUSTED = 5000
UNLABELLED = 10000
_RANGES = 24

# Kinds of bytes whose share of a text is measured; what is left over is one more.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r",
          b".", b",", b"!", b"?", b"'\"", b"-_", b":;", b"()[]{}", b"<>=/\\", b"|", b"#", b"$%&*+@^~`",
          bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0x100))]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _members in enumerate(_KINDS):
    _KIND[np.frombuffer(_members, np.uint8)] = _i


def describe(texts: pa.Array) -> np.ndarray:
    """The measures of each text, one row each."""
    out = []
    for _, _, data, offsets in text_slices(texts):
        n, size = len(offsets) - 1, np.diff(offsets)
        kinds = np.bincount(np.repeat(np.arange(n), size) * (len(_KINDS) + 1) + _KIND[data],
                            minlength=n * (len(_KINDS) + 1)).reshape(n, -1)
        found = find_words(data, offsets, SPACED)
        hashes, words, text = found.hashes(), np.diff(found.first), found.text_of_word()
        order = np.lexsort((hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        count = lambda flags: np.bincount(text[flags], minlength=n)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        length = found.ends - found.starts
        some, bytes_ = np.maximum(words, 1), np.maximum(size, 1)
        out.append(np.column_stack([
            kinds / bytes_[:, None], np.log1p(size), np.log1p(words),
            np.bincount(text, length, minlength=n) / some, count(length > 15) / some, count(length < 3) / some,
            np.bincount(text[order], new, minlength=n) / some ** 0.8, count(again) / some,
            (kinds[:, 4] + 1) / bytes_]))
    return np.concatenate(out) if out else np.zeros((0, len(_KINDS) + 9))


@dataclass
class QualityModel:
    """Range edges of each measure, the weight of each range, and the share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def ranges(self, measures: np.ndarray) -> np.ndarray:
        """The number of the weight that applies for each text and measure."""
        place = np.stack([np.searchsorted(e, m, "right") for e, m in zip(self.edges, measures.T)], axis=1)
        return place + np.arange(len(self.edges)) * (self.edges.shape[1] + 1)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The chance of each text to be good."""
        return _chance(self.weights[self.ranges(measures)].sum(axis=1) + self.weights[-1])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray, least: float = 0.5) -> float:
    """The share of good texts among unlabelled ones, from scores of both.

    If a share p is good, then of any set of scores the unlabelled texts have at
    least p times what trusted ones have.  The set where they have least bounds
    p from above.  Sets with under `least` of the trusted texts are too noisy.
    """
    cuts = np.quantile(trusted, np.linspace(0, 1 - least, 100))
    ratios = [(unlabelled >= c).mean() / (trusted >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def _fit(good: np.ndarray, other: np.ndarray, prior: float | None, size: int, passes: int,
         seed: int) -> np.ndarray:
    """Weights by gradient steps; without a prior, they tell trusted from unlabelled texts."""
    random = np.random.default_rng(seed)
    weights, speed, square = np.zeros(size), np.zeros(size), np.zeros(size)
    batches, step = max(1, len(other) // 500), 0
    for _ in range(passes):
        for p, u in zip(np.array_split(random.permutation(len(good)), batches),
                        np.array_split(random.permutation(len(other)), batches)):
            if not len(p) or not len(u):
                continue
            sp, su = (_chance(weights[x].sum(axis=1) + weights[-1]) for x in (good[p], other[u]))
            if prior is None:
                parts = [(good[p], -(1 - sp) / len(p)), (other[u], su / len(u))]
            else:
                bad_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
                bad = [(other[u], su / len(u)), (good[p], -prior * sp / len(p))]
                if bad_risk >= 0:
                    parts = [(good[p], -prior * (1 - sp) / len(p)), *bad]
                else:
                    parts = [(x, -slope) for x, slope in bad]
            slope = (1e-4 + 1 / len(other)) * weights  # fewer texts, smoother weights
            for x, s in parts:
                slope += np.bincount(x.ravel(), np.repeat(s, x.shape[1]), size)
                slope[-1] += s.sum()
            step += 1
            speed = 0.9 * speed + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            weights -= 0.03 * speed / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train(trusted: np.ndarray, unlabelled: np.ndarray, passes: int = 30, seed: int = 3) -> QualityModel:
    """Learn from the measures of trusted and unlabelled texts."""
    both = np.concatenate([trusted, unlabelled])
    if not len(trusted) or not len(unlabelled):
        return QualityModel(np.zeros((trusted.shape[1], 1)), np.zeros(2 * trusted.shape[1] + 1), 0.5)
    edges = np.quantile(both, np.linspace(0, 1, _RANGES + 1)[1:-1], axis=0).T
    size = edges.shape[0] * _RANGES + 1
    model = QualityModel(edges, np.zeros(size), 0.5)
    good, other = model.ranges(trusted), model.ranges(unlabelled)
    model.weights = _fit(good, other, None, size, passes // 3, seed)
    model.prior = estimate_prior(model.scores(trusted), model.scores(unlabelled))
    model.weights = _fit(good, other, model.prior, size, passes, seed)
    return model


def learn_quality(docs: DataFrame, trusted_ids: DataFrame, trusted: int = TRUSTED, unlabelled: int = UNLABELLED,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on bounded samples: documents in `trusted_ids` (column `id`), and any of `docs`."""
    known = trusted_ids.select("id", F.lit("trusted").alias("kind"))
    any_doc = docs.select(F.col(id_col).alias("id"), F.lit("unlabelled").alias("kind")).filter("id is not null")
    ids = keep(sample(known, "id", trusted).union(sample(any_doc, "id", unlabelled)))

    def start():
        return lambda texts: [describe(texts).tolist()]

    texts = rows_with_ids(docs, id_col, ids.select("id").distinct())
    measured = annotate(texts, text_col, start, "measures array<double>", [id_col])
    rows = measured.join(ids, F.col(id_col) == F.col("id")).select("kind", "id", "measures").collect()
    rows.sort(key=lambda r: (r.kind, r.id, r.measures))
    width = describe(pa.array(["a"])).shape[1]
    of = lambda kind: np.array([r.measures for r in rows if r.kind == kind]).reshape(-1, width)
    return train(of("trusted"), of("unlabelled"))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus `score`, from 0 to 1 for the best.

    A null or empty text is scored by its form like any other.  A column of
    `docs` named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: [shared.value.scores(describe(texts))]

    return annotate(docs, text_col, start, "score double", carry)
