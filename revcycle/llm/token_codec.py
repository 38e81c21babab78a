"""Encode texts with a word-level byte-pair tokenizer, and decode them again.

A word's symbols lie in a row, and the ranks of adjacent pairs are the leaves
of a segment tree whose nodes hold the least (rank, place) below them.  The
root is therefore the leftmost pair of lowest rank.  A merge changes three
leaves at most, and the nodes above them, until the root is empty.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import replace

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from revcycle.llm.bpe import SPACE, BoundedCache, Vocabulary, byte_letters, load_vocabulary, without_model
from revcycle.llm.words import annotate, held_by_worker

# Entries of each of a Python worker's two caches.  Words recur in many chunks, so theirs fills more slowly.
CACHED_WORDS = 200_000

CHUNKS = re.compile(rf"[^{SPACE}]+")
# Words of printable Latin text (in lower case) split without the library.  No Latin character below the last one
# here is changed by normalization to composed characters.
_LATIN = "\u024f"
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_LATIN_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
_BYTE_LETTERS = dict(enumerate(byte_letters()))

# A pair in the tree is one number: its rank, then its place in the word, then the merged id.
_ID_BITS, _PLACE_BITS = 24, 32
_ID, _PLACE = (1 << _ID_BITS) - 1, (1 << _PLACE_BITS) - 1
_EMPTY = 1 << 100
# Nodes below each node of the tree.  Most words have fewer pairs, so their tree is a root over its leaves.
_FAN = 32


def rank_pairs(merges: dict[tuple[int, int], tuple[int, int]]) -> dict[tuple[int, int], int]:
    """Each pair as the tree holds it, at place 0."""
    return {pair: rank << _ID_BITS + _PLACE_BITS | merged for pair, (rank, merged) in merges.items()}


def merge_word(symbols: list[int], ranked: dict[tuple[int, int], int]) -> list[int]:
    """Byte-pair encode one word's symbols."""
    pairs, find = len(symbols) - 1, ranked.get
    if pairs < 1:
        return symbols
    leaves = [_EMPTY if (value := find(pair)) is None else value + (i << _ID_BITS)
              for i, pair in enumerate(zip(symbols, symbols[1:]))]
    tree = [leaves]
    while len(below := tree[-1]) > _FAN:
        tree.append([min(below[i:i + _FAN]) for i in range(0, len(below), _FAN)])
    top, deep = tree[-1], len(tree) > 1
    after, before = [*range(1, pairs + 2)], [*range(-1, pairs)]

    while (root := min(top)) != _EMPTY:
        left, merged = root >> _ID_BITS & _PLACE, root & _ID
        right, ahead = after[left], before[left]
        symbols[left], symbols[right] = merged, -1
        after[left] = beyond = after[right]
        value = None
        if beyond <= pairs:
            before[beyond] = left
            leaves[right] = _EMPTY
            value = find((merged, symbols[beyond]))
        leaves[left] = _EMPTY if value is None else value + (left << _ID_BITS)
        if ahead >= 0:
            value = find((symbols[ahead], merged))
            leaves[ahead] = _EMPTY if value is None else value + (ahead << _ID_BITS)
        if deep:
            for place in {right, left, ahead}:
                if 0 <= place < pairs:
                    for below, above in zip(tree, tree[1:]):
                        place //= _FAN
                        above[place] = min(below[place * _FAN:(place + 1) * _FAN])
    return [s for s in symbols if s >= 0]


class TokenCodec:
    """Encodes and decodes whole texts as the tokenizer's own library does.

    The library supplies the normalizer and the split into words, which are
    Unicode tables rather than encoding; the merging is done here.
    """

    def __init__(self, content: str, cached_words: int = CACHED_WORDS):
        vocabulary = load_vocabulary(content)
        self._ranked = rank_pairs(vocabulary.merges)
        self.vocabulary: Vocabulary = replace(vocabulary, merges={})  # the ranked pairs take their place
        rules = Tokenizer.from_str(without_model(content))
        self._normalize = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._special = self.vocabulary.special_pattern()
        self._words = BoundedCache(self._encode_word, cached_words)
        self._chunks = BoundedCache(self._encode_chunk, cached_words)

    def _encode_word(self, word: str) -> bytes:
        ids, end = self.vocabulary.ids, self.vocabulary.word_end
        symbols = [ids[c] for c in word[:-1]] + [ids[word[-1] + end]]
        return array("I", merge_word(symbols, self._ranked)).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isprintable() and max(chunk) <= _LATIN:
            if chunk.isascii():
                words = _ASCII_WORDS.findall(chunk.lower())
            else:
                words = [word.encode().decode("latin-1").translate(_BYTE_LETTERS)
                         for word in _LATIN_WORDS.findall(chunk.lower())]
            return b"".join(map(self._words.__getitem__, words))
        return b"".join(self._words[word] for word, _ in self._split(self._normalize(chunk)))

    def encode(self, text: str) -> array:
        """Token ids; a special token's own string becomes that token."""
        parts = self._special.split(text) if self._special else [text]
        ids = array("I")
        for i, part in enumerate(parts):
            if i % 2:
                ids.append(self.vocabulary.special[part])
            else:
                ids.frombytes(b"".join(map(self._chunks.__getitem__, CHUNKS.findall(part))))
        return ids

    def decode(self, ids: array) -> str:
        """The tokens' strings with a space between; such files name no other decoder."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


def _codec(content: str) -> TokenCodec:
    """One per Python worker, so that its caches outlive a task."""
    return held_by_worker(("codec", content), lambda: TokenCodec(content))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 carry: list[str] | None = None, decode: bool = True) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus `token_ids` and, with `decode`, `decoded`.

    `token_ids` holds the ids as little-endian unsigned 32-bit integers, and
    `decoded` the text that they decode to.  `tokenizer_path` is the
    tokenizer's JSON file, read here and sent along with the tasks.  A null or
    empty text has no ids and decodes to an empty text.  Columns of `docs` with
    the two names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        codec = _codec(content.value)

        def encode(texts: pa.Array) -> list[list]:
            ids = [codec.encode(text) for text in texts.to_pylist()]
            found = [[i.tobytes() for i in ids]]
            return found + [[codec.decode(i) for i in ids]] if decode else found
        return encode

    return annotate(docs, text_col, start, "token_ids binary, decoded string" if decode else "token_ids binary",
                    carry)
