"""Find benchmark passages in training texts.

Benchmark texts are cut into windows of consecutive words, and the hashes of
all windows go to every task as one set.  Tasks slide the same window over
whole documents, look each one up, compare the words of every hit, and mark
the words that hits cover.  A benchmark beyond `BLOCK_WINDOWS` windows is taken
in blocks of that size, so what is sent to tasks has a bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.llm.words import ALPHANUMERIC, annotate, find_words, run_hashes, text_slices

WINDOW = 13
# Windows in a block; one takes 16 bytes and its item's share of text.
BLOCK_WINDOWS = 1_000_000
_FILTER = 1 << 20


@dataclass
class WindowSet:
    """Windows of a block of benchmark items, sorted by hash."""

    lengths: list[int]  # window sizes: the full one, and those of short items
    hashes: np.ndarray
    items: np.ndarray  # item number of each window
    at: np.ndarray  # its first word in `words`
    words: list[bytes]
    names: list[str | None]
    likely: np.ndarray  # by low bits of a hash: false if no window has them

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], window: int) -> WindowSet:
        texts = pa.array([text for _, text in rows], pa.string())
        hashes, items, at, words, lengths = [], [], [], [], {window}
        for row, _, data, offsets in text_slices(texts):
            found = find_words(data, offsets, ALPHANUMERIC)
            values, whole = found.hashes(), data.tobytes().lower()
            for i in range(len(offsets) - 1):
                first, end = found.first[i], found.first[i + 1]
                if first == end:
                    continue
                size = min(window, end - first)
                starts = np.arange(first, end - size + 1)
                lengths.add(int(size))
                hashes.append(run_hashes(values, starts, starts + size))
                items.append(np.full(len(starts), row + i))
                at.append(starts - first + len(words))
                words += [whole[a:b] for a, b in zip(found.starts[first:end], found.ends[first:end])]
        hashes, items, at = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, items, at))
        hashes = hashes.astype(np.uint64)
        order = np.argsort(hashes, kind="stable")
        likely = np.zeros(_FILTER, bool)
        likely[hashes & np.uint64(_FILTER - 1)] = True
        return cls(sorted(lengths), hashes[order], items[order], at[order], words,
                   [name for name, _ in rows], likely)

    def scan(self, texts: pa.Array) -> list[list]:
        """Per text: its number of words, the places of words hit, the items hit."""
        counts, places, names = [], [], []
        for _, _, data, offsets in text_slices(texts):
            found = find_words(data, offsets, ALPHANUMERIC)
            sizes = np.diff(found.first)
            counts += sizes.tolist()
            covered, hit = self._hits(found)
            for i in range(len(sizes)):
                names.append(sorted(hit.get(i, ())))
                places.append(np.flatnonzero(covered[found.first[i]:found.first[i + 1]])
                              if i in hit else [])
        return [counts, places, names]

    def _hits(self, found) -> tuple[np.ndarray, dict[int, set[str]]]:
        values, total = found.hashes(), len(found.starts)
        last = np.repeat(found.first[1:], np.diff(found.first))  # end of each word's text
        change, hit = np.zeros(total + 1, np.int64), {}
        lower = None
        for size in self.lengths:
            starts = np.arange(total - size + 1)
            hashes = run_hashes(values, starts, starts + size)
            starts = np.flatnonzero(self.likely[hashes & np.uint64(_FILTER - 1)]
                                    & (starts + size <= last[:len(starts)]))
            first = np.searchsorted(self.hashes, hashes[starts], "left")
            end = np.searchsorted(self.hashes, hashes[starts], "right")
            for start, a, b in zip(starts[first < end], first[first < end], end[first < end]):
                lower = lower if lower is not None else found.data.tobytes().lower()
                words = [lower[x:y] for x, y in zip(found.starts[start:start + size],
                                                    found.ends[start:start + size])]
                same = {int(self.items[k]) for k in range(a, b)
                        if self.words[self.at[k]:self.at[k] + size] == words}
                if same:
                    change[start] += 1
                    change[start + size] -= 1
                    text = int(np.searchsorted(found.first, start, "right")) - 1
                    hit.setdefault(text, set()).update(
                        self.names[i] for i in same if self.names[i] is not None)
        return np.cumsum(change[:-1]), hit


def _blocks(benchmark: DataFrame, item_col: str, text_col: str,
            most: int) -> Iterator[tuple[list[tuple[str | None, str]], bool]]:
    """Benchmark items in runs of at most `most` windows, each with whether it is the last.

    An item with more windows is a run of its own.
    """
    rows, size = [], 0
    items = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).filter(
        F.col(text_col).isNotNull()).distinct()
    for name, text in items.toLocalIterator():
        windows = len(text) // 2 + 1  # no text has more words than that
        if rows and size + windows > most:
            yield rows, False
            rows, size = [], 0
        rows.append((name, text))
        size += windows
    yield rows, True


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_percent: int = 5,
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  carry: list[str] | None = None, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus what the benchmark has in common.

    Words are runs of ASCII letters (in either case), digits and non-ASCII
    characters.  `n_words` counts them, `hit_words` lists the places (from 0)
    of those inside benchmark windows and `n_hit` counts these, `items` lists
    the benchmark items met, as strings in order, and `contaminated` is true if
    hits make up `min_percent` of the words.  An item with fewer words than
    `window` is one window.  A null or empty text on either side has no words
    and meets nothing; hits of an item without an id count but are not listed.
    Columns of `docs` with the five names are replaced.
    """
    new = {"n_words", "hit_words", "n_hit", "items", "contaminated"}
    found = docs.drop(*new)
    kept = [c for c in (found.columns if carry is None else carry) if c not in new]
    earlier = []
    for rows, last in _blocks(benchmark, item_col, item_text_col, block_windows):
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet.of(rows, window))
        found = annotate(found, text_col, lambda w=windows: w.value.scan,
                         "n_words long, hit_words array<int>, items array<string>",
                         [*(kept if last else dict.fromkeys([*kept, text_col])), *earlier])
        if earlier:
            found = found.withColumns({c: F.array_union(c, f"__{c}") for c in ("hit_words", "items")})
            found = found.drop(*earlier)
        if not last:
            found = found.withColumnsRenamed({"hit_words": "__hit_words", "items": "__items"})
            earlier = ["__hit_words", "__items"]
    n_hit = F.size("hit_words").cast("long")
    return found.withColumns({
        "hit_words": F.array_sort("hit_words"), "items": F.array_sort("items"), "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))})
