"""Count a byte-level tokenizer's tokens without producing them.

A word starts as one symbol per byte.  Adjacent pairs wait in a heap by merge
rank; symbols form a linked list.  Every merge takes one symbol away, so the
count is the number of bytes less the number of merges, and no token ids are
put together.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from revcycle.llm.bpe import SPACE, BoundedCache, Vocabulary, byte_letters, load_vocabulary
from revcycle.llm.words import annotate, held_by_worker

# Entries of each of a Python worker's two caches (words, and words with their punctuation).
CACHED_WORDS = 400_000

# How byte-level tokenizers split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond this character, which letters there are depends on the Unicode version: the library's counts.
LATIN = "\u024f"
# The same boundaries where white space is involved, and no others: cheap to find.
CHUNKS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def count_merges(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> int:
    """Merges that byte-pair encoding makes in one word."""
    size = len(symbols)
    heap = [(found[0], i, found[1], pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (found := merges.get(pair))]
    if not heap:
        return 0
    heapify(heap)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    done = 0
    while heap:
        _, left, merged, pair = heappop(heap)
        right = after[left]
        if right >= size or (symbols[left], symbols[right]) != pair:
            continue  # one of the two was merged with another symbol since
        done += 1
        symbols[left], symbols[right] = merged, -1
        after[left] = beyond = after[right]
        if beyond < size:
            before[beyond] = left
            pair = merged, symbols[beyond]
            if found := merges.get(pair):
                heappush(heap, (found[0], left, found[1], pair))
        if (ahead := before[left]) >= 0:
            pair = symbols[ahead], merged
            if found := merges.get(pair):
                heappush(heap, (found[0], ahead, found[1], pair))
    return done


class TokenCounter:
    """Counts tokens of whole texts as the tokenizer's own library does."""

    def __init__(self, vocabulary: Vocabulary, cached_words: int = CACHED_WORDS):
        self._merges = vocabulary.merges
        self._of_byte = [vocabulary.ids[c] for c in byte_letters()]
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = vocabulary.special_pattern()
        self._words = BoundedCache(self._count_word, cached_words)
        self._chunks = BoundedCache(self._count_chunk, cached_words)

    def _count_word(self, word: str) -> int:
        data = word.encode()
        return len(data) - count_merges([self._of_byte[b] for b in data], self._merges)

    def _count_chunk(self, chunk: str) -> int:
        words = WORDS.findall(chunk)
        if max(chunk) > LATIN:
            words = [chunk[a:b] for _, (a, b) in self._split(chunk)]
        return sum(map(self._words.__getitem__, words))

    def count(self, text: str) -> int:
        """Tokens of `text`; a special token's own string counts as one."""
        parts = self._special.split(text) if self._special else [text]
        return len(parts) // 2 + sum(
            sum(map(self._chunks.__getitem__, CHUNKS.findall(part))) for part in parts[::2])


def _counter(content: str) -> TokenCounter:
    """One per Python worker, so that its caches outlive a task."""
    return held_by_worker(("counter", content), lambda: TokenCounter(load_vocabulary(content)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, text_col: str = "text",
                 carry: list[str] | None = None) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus `n_bytes`, `n_tokens`, `over_limit`.

    `over_limit` marks more than `limit` tokens.  `tokenizer_path` is a
    byte-level tokenizer's JSON file, read here and sent along with the tasks.
    A null or empty text has no bytes and no tokens.  Columns of `docs` with
    the three names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = _counter(content.value)

        def count(texts: pa.Array) -> list[list[int]]:
            texts = texts.to_pylist()
            return [[len(t.encode()) for t in texts], [counter.count(t) for t in texts]]
        return count

    counted = annotate(docs.drop("over_limit"), text_col, start, "n_bytes long, n_tokens long", carry)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
