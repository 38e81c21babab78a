"""Tell the language of texts, word by word, also where a text mixes languages.

A linear-chain conditional random field labels every word.  A word is scored by
its first and last bytes, the byte triples inside it and the word itself (which
makes up a lexicon); learned transitions say how readily one language follows
another.  Forward-backward gives each word's probabilities, and a document is
in the language that most of its words are in.

The field is trained on a bounded sample of labelled texts, spliced together
so that it sees languages change.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.folds import sample_per_class
from revcycle.llm.shared import keep, rows_with_ids
from revcycle.llm.words import Words, annotate, byte_class, find_words, held_by_worker, run_hashes, text_slices

# Training excerpts per language, and their length in characters.
EXCERPTS = 1000
EXCERPT_CHARS = 500
UNKNOWN = "und"

_LETTERS = byte_class(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_ASCII_LETTERS = byte_class(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)))
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
_FEATURES = 1 << 16
# Longer texts are labelled in chains of this many words.
_CHAIN = 128


def _word_features(found: Words) -> np.ndarray:
    """For each word its lexicon entry and affixes of two and three bytes."""
    data = _LOWER[found.data].astype(np.uint64) + np.uint64(1)
    starts, ends = found.starts, found.ends
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + n, ends)) for n in (2, 3)]
    spans += [(np.maximum(ends - n, starts), ends) for n in (2, 3)]
    return np.stack([(run_hashes(data, a, b) + np.uint64(kind * 0x9E3779B9)) % np.uint64(_FEATURES)
                     for kind, (a, b) in enumerate(spans)], axis=1).astype(np.int64)


def _triples(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """A feature for the three bytes from each byte on, and the place of each word's first.

    Triples reach past the end of a word, so they also see how it ends.
    """
    data = np.concatenate([_LOWER[found.data], np.zeros(2, np.uint32)])
    joined = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64), found.starts


@dataclass
class LanguageField:
    """A trained field: one column per language in every array."""

    languages: list[str]
    words: np.ndarray  # weights of word features
    triples: np.ndarray
    moves: np.ndarray  # [from, to]

    def scores(self, found: Words) -> np.ndarray:
        """How well each word fits each language by itself."""
        features, (triples, _) = _word_features(found), _triples(found)
        total = sum(self.words[features[:, k]] for k in range(features.shape[1]))
        edges = np.stack([found.starts, found.ends], axis=1).ravel()
        weights = np.concatenate([self.triples[triples], np.zeros((1, len(self.languages)), np.float32)])
        return total + np.add.reduceat(weights, edges, axis=0)[::2]

    def word_chances(self, found: Words) -> np.ndarray:
        """Each word's probability of being in each language."""
        if not len(found.starts) or not self.languages:
            return np.zeros((len(found.starts), len(self.languages)))
        place, chain = chains(found.first)
        emitted = np.zeros((place.max() + 1, chain.max() + 1, len(self.languages)))
        inside = np.zeros(emitted.shape[:2], bool)
        emitted[place, chain], inside[place, chain] = self.scores(found), True
        return forward_backward(emitted, inside, self.moves)[0][place, chain]


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in its chain, and the number of that chain."""
    sizes = np.diff(first)
    within = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    parts = -(-sizes // _CHAIN)
    begin = np.concatenate([[0], np.cumsum(parts)[:-1]])
    return within % _CHAIN, np.repeat(begin, sizes) + within // _CHAIN


def forward_backward(emitted: np.ndarray, inside: np.ndarray,
                     moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities [place, chain, label], and expected moves [from, to].

    `inside` tells a chain's words from the padding behind its end.
    """
    fit, step = np.exp(emitted - emitted.max(axis=2, keepdims=True)), np.exp(moves)
    ahead, behind = np.empty_like(fit), np.ones_like(fit)
    ahead[0] = fit[0]
    for t in range(1, len(fit)):
        ahead[t] = ahead[t - 1] @ step * fit[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(len(fit) - 2, -1, -1):
        later = fit[t + 1] * behind[t + 1]
        back = later @ step.T
        on = inside[t + 1]
        pairs = ahead[t][on] / np.maximum((ahead[t] * back).sum(axis=1, keepdims=True)[on], 1e-300)
        expected += pairs.T @ later[on]
        behind[t] = np.where(on[:, None], back / back.sum(axis=1, keepdims=True), 1.0)
    chance = ahead * behind
    return chance / chance.sum(axis=2, keepdims=True), expected * step


def train(rows: list[tuple[str, str]], passes: int = 6, seed: int = 7) -> LanguageField:
    """Fit a field to (language, text) rows by gradient steps on spliced texts."""
    languages = sorted({language for language, _ in rows})
    label = {language: i for i, language in enumerate(languages)}
    random, size = np.random.default_rng(seed), len(languages)
    field = LanguageField(languages, np.zeros((_FEATURES, size), np.float32),
                          np.zeros((_FEATURES, size), np.float32), np.zeros((size, size)))
    if size < 2:
        return field
    squares = [np.full(x.shape, 1e-2) for x in (field.words, field.triples, field.moves)]
    for _ in range(passes):
        order = random.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 200)):
            _step(field, squares, [rows[i] for i in part], label)
    return field


def _step(field: LanguageField, squares: list[np.ndarray], rows: list[tuple[str, str]],
          label: dict[str, int]) -> None:
    """One adaptive gradient step; all texts of the batch form one text that changes language."""
    for _, _, data, offsets in text_slices(pa.array([text for _, text in rows]), 1 << 30):
        found = find_words(data, offsets, _LETTERS)
        truth = np.repeat([label[language] for language, _ in rows], np.diff(found.first))
        if not len(truth):
            return
        place, chain = chains(np.array([0, len(truth)]))
        emitted = np.zeros((place.max() + 1, chain.max() + 1, len(label)))
        inside = np.zeros(emitted.shape[:2], bool)
        emitted[place, chain], inside[place, chain] = field.scores(found), True
        chance, expected = forward_backward(emitted, inside, field.moves)
        miss = -chance[place, chain]
        miss[np.arange(len(truth)), truth] += 1
        seen = np.zeros_like(expected)
        joined = chain[1:] == chain[:-1]
        np.add.at(seen, (truth[:-1][joined], truth[1:][joined]), 1)

        features, (triples, _) = _word_features(found), _triples(found)
        sizes = found.ends - found.starts
        inner = np.repeat(found.starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        inner = triples[inner + np.arange(len(inner))]
        slopes = (_sums(features.ravel(), np.repeat(miss, features.shape[1], axis=0)),
                  _sums(inner, np.repeat(miss, sizes, axis=0)), seen - expected)
        for weights, square, slope in zip((field.words, field.triples, field.moves), squares, slopes):
            slope = slope / len(rows)
            square += slope ** 2
            weights += (0.2 * slope / np.sqrt(square)).astype(weights.dtype)


def _sums(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(features, v, _FEATURES) for v in values.T], axis=1)


def learn_languages(docs: DataFrame, excerpts: int = EXCERPTS, id_col: str = "doc_id",
                    text_col: str = "text", language_col: str = "lang") -> LanguageField:
    """Train on at most `excerpts` texts per language of `docs`, an excerpt from each."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(language_col).alias("language")).filter(
        "id is not null and language is not null")
    ids = keep(sample_per_class(labelled, "language", "id", excerpts))
    texts = rows_with_ids(docs, id_col, ids.select("id"))
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.char_length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    rows = texts.filter(F.col(language_col).isNotNull() & text.isNotNull()).select(
        F.col(language_col), F.substring(text, start.cast("int"), F.lit(EXCERPT_CHARS)), id_col)
    return train([(r[0], r[1]) for r in sorted(rows.collect(), key=lambda r: (r[2], r[1]))])


def label_languages(docs: DataFrame, field: LanguageField, text_col: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus `lang_pred`, `score` and `lang_words`.

    `score` is the mean probability of the language over the text's words, and
    `lang_words` the number of words that are likeliest in each language.  A
    text without letters, an empty or a null one is `und` with score 0.
    Columns of `docs` with the three names are replaced.
    """
    model, name = docs.sparkSession.sparkContext.broadcast(field), uuid.uuid4().hex

    def start():
        field = held_by_worker(name, lambda: model.value)

        def label(texts: pa.Array) -> list[list]:
            names, scores, counts = [], [], []
            for row, _, data, offsets in text_slices(texts):
                found = find_words(data, offsets, _LETTERS)
                chances = field.word_chances(found)
                likeliest = chances.argmax(axis=1) if chances.size else np.zeros(0, int)
                plain = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[data])])[offsets]
                for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                    lettered = plain[i + 1] > plain[i] or (
                        b > a and any(map(str.isalpha, texts[row + i].as_py())))
                    if not lettered or not field.languages:
                        names.append(UNKNOWN), scores.append(0.0), counts.append([])
                        continue
                    mean = chances[a:b].mean(axis=0)
                    best = int(mean.argmax())
                    names.append(field.languages[best]), scores.append(float(min(mean[best], 1.0)))
                    counts.append([*zip(field.languages, np.bincount(
                        likeliest[a:b], minlength=len(mean)).tolist())])
            return [names, scores, counts]
        return label

    return annotate(docs, text_col, start,
                    "lang_pred string, score double, lang_words map<string,long>", carry)
