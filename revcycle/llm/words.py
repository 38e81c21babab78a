"""Words of whole text columns, found and hashed with numpy.

Arrow hands a batch of texts over as one buffer of UTF-8 bytes.  The functions
here mark the words in that buffer and hash them (or runs of them) for the
whole batch at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are worked on in slices of about this many bytes, so memory stays flat
# however many rows a batch has.  A longer text makes up a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(members: bytes, complement: bool = False) -> np.ndarray:
    """A 256-entry mask that is true for `members` (or for all other bytes)."""
    mask = np.zeros(256, bool)
    mask[np.frombuffer(members, np.uint8)] = True
    return ~mask if complement else mask


# Words that end only at white space.
SPACED = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d", complement=True)
# Words of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B))
                          + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking value per byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i (mod 2^64) for i up to `size` at least."""
    return _powers(1 << max(20, int(size).bit_length()))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash values[start:end] for every pair; equal runs have equal hashes."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts: byte offsets, and where each text's words begin."""

    data: np.ndarray  # the slice's bytes
    texts: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # number of the first word of each text, and the count of all

    def hashes(self) -> np.ndarray:
        """A hash of each word, with A-Z read as a-z."""
        return run_hashes(_BYTES[self.data], self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, texts: np.ndarray, member: np.ndarray) -> Words:
    """Words (longest runs of `member` bytes) of texts that lie end to end in `data`."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    here, before = inside[1:], inside[:-1]
    starts = np.flatnonzero(here & (~before | edge))
    ends = np.flatnonzero(before & (~here | edge))
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts))


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for slices of a text column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


_held: dict[object, object] = {}


def held_by_worker(key: object, make: Callable[[], object]) -> object:
    """What `make` returns, held in this Python worker until a task asks for something else.

    Workers serve one job after another, so what a finished job held would take memory from the next.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def annotate(docs: DataFrame, text_col: str, start: Callable[[], Callable[[pa.Array], list]],
             new: str, carry: list[str] | None = None) -> DataFrame:
    """The columns `carry` of `docs` (default: all) plus those of the schema `new`.

    `start` runs once per task and returns a function that takes a slice of
    texts (null read as empty) and gives the values of each new column.  Slices
    are bounded in bytes, so tasks need little memory however long texts are.
    """
    fields = StructType.fromDDL(new)
    kept = [c for c in (docs.columns if carry is None else carry) if c not in fields.names]
    # A text that is carried anyway is not sent a second time.
    sent = [] if text_col in kept else [F.col(text_col).alias("__text")]
    skip, at = (1, 0) if sent else (0, kept.index(text_col))
    schema = StructType([docs.schema[c] for c in kept] + fields.fields)
    types = to_arrow_schema(fields).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            texts = batch.column(at).fill_null("")
            for row, end, _, _ in text_slices(texts):
                found = work(texts.slice(row, end - row))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(row, end - row) for c in batch.columns[skip:]]
                    + [pa.array(v, t) for v, t in zip(found, types)], names=schema.names)

    return docs.select(*sent, *kept).mapInArrow(run, schema)
