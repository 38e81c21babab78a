"""How far apart the sources of a corpus are in the words they use.

Each source of a language is a distribution over the language's common terms,
smoothed so that no term has no share.  Two distributions differ by the sum of
(p - q)^2 / (p + q) over all terms, in whole numbers throughout.

Terms are shuffled as 64-bit digests; their text stays behind in a table that
has one row per term, source and part of the input.  It is read again for common
terms only, of which the least and the greatest text per digest are compared:
where they differ, texts share the digest, and these are counted anew apart
from each other.  The text is joined back to the terms that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.shared import small, stored
from revcycle.llm.words import byte_class, find_words, mix, run_hashes, text_slices

# Terms are runs of ASCII letters and all other non-ASCII characters.
TERM = byte_class(bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
# Values for a second hash, independent of the one that makes the digest.
SECOND = mix(np.arange(1001, 1257, dtype=np.uint64))[LOWER]

# Texts are counted in slices of about this many bytes, which a processor's cache can hold.
SLICE_BYTES = 1 << 18
# Rows that a task counts before it hands them on; 32 bytes of text weigh as much as a row.
TALLY_ROWS = 3_000_000
# Sources that may be sent to all tasks at once; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def _ranks(source: np.ndarray) -> np.ndarray:
    """Small numbers in place of sources; sorting by two bytes is faster than by eight."""
    names, rank = np.unique(source, return_inverse=True)
    return rank.astype(np.uint16 if len(names) < 1 << 16 else np.int64)


def _runs(rank: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of words by term and source, and where in it a new term and a new (term, source) begin.

    Words are of one term if both hashes agree.  Equal ones keep their order.
    """
    order = np.argsort(rank, kind="stable")
    order = order[np.argsort(first[order], kind="stable")]
    a, b = first[order], second[order]
    if ((a[1:] == a[:-1]) & (b[1:] != b[:-1])).any():
        order = np.lexsort((rank, second, first))
        a, b = first[order], second[order]
    new_term = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
    rank = rank[order]
    return order, new_term, new_term | np.r_[True, rank[1:] != rank[:-1]]


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces data[start:end] as an Arrow column of strings."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    letters = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(starts),
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])


class _Tally:
    """Terms of one task by source; handed on whenever it grows too large, and at the end."""

    def __init__(self, digest_bits: int):
        self.shift, self.parts, self.texts, self.size = np.uint64(64 - digest_bits), [], [], 0

    def add(self, sources: np.ndarray, data: np.ndarray, texts: np.ndarray) -> None:
        """Count a slice of texts; `sources` has the number of each one's source."""
        words = find_words(data, texts, TERM)
        if not len(words.starts):
            return
        first, second = words.hashes(), run_hashes(SECOND[data], words.starts, words.ends)
        text = words.text_of_word()
        order, new_term, new = _runs(_ranks(sources)[text], first, second)
        text = text[order]
        in_new_text = new | np.r_[True, text[1:] != text[:-1]]
        begin, place = np.flatnonzero(new), order[new_term]
        at = order[begin]
        self.parts.append((first[at], second[at], sources[text[begin]], np.diff(np.r_[begin, len(order)]),
                           np.add.reduceat(in_new_text, begin, dtype=np.int64),
                           np.cumsum(new_term)[begin] - 1 + sum(map(len, self.texts))))
        self.texts.append(_texts(LOWER[data], words.starts[place], words.ends[place]))
        self.size += len(begin) + self.texts[-1].nbytes // 32

    def take(self) -> pa.RecordBatch:
        """All counts so far, added up; the tally is empty afterwards."""
        first, second, source, n, docs, text = map(np.concatenate, zip(*self.parts))
        order, new_term, new = _runs(_ranks(source), first, second)
        begin = np.flatnonzero(new)
        at = order[begin]
        spelled = pa.concat_arrays(self.texts).take(pa.array(text[order[new_term]])).cast(pa.string())
        self.parts, self.texts, self.size = [], [], 0
        return pa.RecordBatch.from_arrays(
            [pa.array(source[at]), pa.array((first[at] >> self.shift).view(np.int64)),
             spelled.take(pa.array(np.cumsum(new_term)[begin] - 1)),
             pa.array(np.add.reduceat(n[order], begin)), pa.array(np.add.reduceat(docs[order], begin))],
            names=["source_id", "digest", "term", "n", "docs"])


def _count_terms(digest_bits: int):
    """A function for Spark that counts the terms of rows of a source's number and a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(digest_bits)
        for batch in batches:
            sources = batch.column(0).to_numpy()
            for row, end, data, texts in text_slices(batch.column(1), SLICE_BYTES):
                tally.add(sources[row:end], data, texts)
                if tally.size > TALLY_ROWS:
                    yield tally.take()
        if tally.size:
            yield tally.take()
    return run


def _split_clashes(counts: DataFrame, terms: DataFrame, texts: DataFrame) -> DataFrame:
    """`counts` with `split`: empty, or the term's text where several common texts share its digest."""
    counts = counts.withColumn("split", F.lit(""))
    clashes = texts.filter("low <> high").select("digest")
    if clashes.isEmpty():
        return counts
    clashes = small(clashes)
    apart = terms.join(clashes, "digest", "left_semi").groupBy(
        "source_id", "digest", F.col("term").alias("split")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counts.join(clashes, "digest", "left_anti").unionByName(apart)


def _share(count: str, all_terms: str) -> Column:
    """A term's smoothed share: 1 + floor(10^9 * (count + 2) / (all_terms + 2 * kinds)).

    Divided a thousandth at a time, which stays exact in 64 bits for up to
    9 * 10^15 terms.
    """
    whole = f"({all_terms} + 2 * kinds)"
    share, rest = f"(({count} + 2) div {whole})", f"(({count} + 2) % {whole})"
    for _ in range(3):
        share, rest = f"(1000 * {share} + 1000 * {rest} div {whole})", f"(1000 * {rest} % {whole})"
    return F.expr(f"1 + {share}")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _sources(docs: DataFrame) -> DataFrame:
    """One row per source of a language, with numbers for both.  So few rows are numbered in one task."""
    groups = docs.select("lang", "source").distinct()
    return groups.select("lang", "source", F.row_number().over(Window.orderBy("lang", "source")).cast("long").alias("source_id"),
                         F.dense_rank().over(Window.orderBy("lang")).cast("long").alias("lang_id"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """How each source of a language differs from the language's others, and by which terms.

    One row per (`lang`, `source`, `part`, `item`), with `value` and `rank`:
    part ``pair`` lists every other source of the language by its distance;
    part ``term`` the `top` terms that the source uses more than the language
    does, by what they add to the distance from the language.  Equal values are
    ranked in the order of the items' bytes.

    Terms are the texts' runs of letters, with A-Z read as a-z; those in at
    least `min_docs` documents of a language count.  Null values of `text`,
    `lang` and `source` are read as empty.  Where a language has no such terms,
    its sources are 0 apart.  Other columns of `docs` are ignored; an empty
    table gives an empty result.  `digest_bits` below 64 makes digests clash,
    which costs time but changes no result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = small(stored(_sources(docs), "sources"), BROADCAST_SOURCES)
    numbered = docs.join(sources, ["lang", "source"]).select("source_id", "text")
    terms = stored(numbered.mapInArrow(_count_terms(digest_bits),
                                       "source_id long, digest long, term string, n long, docs long"), "terms")

    counts = terms.groupBy("source_id", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stored(counts.join(sources.select("source_id", "lang_id"), "source_id"), "term-counts")
    common = counts.groupBy("lang_id", "digest").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    common = stored(common.select("digest").distinct(), "common-digests")
    texts = stored(terms.join(small(common), "digest", "left_semi").groupBy("digest").agg(
        F.min("term").alias("low"), F.max("term").alias("high")), "term-texts")

    # A term's rows: one per source of the language.
    of_term = Window.partitionBy("lang_id", "digest", "split")
    kept = stored(_split_clashes(counts.drop("lang_id"), terms, texts)
                  .join(sources.select("source_id", "lang_id"), "source_id")
                  .withColumn("in_docs", F.sum("docs").over(of_term)).filter(F.col("in_docs") >= min_docs)
                  .withColumn("in_lang", F.sum("n").over(of_term))
                  .withColumn("is_first", F.row_number().over(of_term.orderBy("source_id")) == 1)
                  .select("source_id", "lang_id", "digest", "split", "n", "in_lang", "is_first"), "kept-terms")

    langs = kept.groupBy("lang_id").agg(F.sum("n").alias("lang_terms"), F.count_if("is_first").alias("kinds"))
    sums = kept.groupBy("source_id").agg(F.sum("n").alias("terms"), F.count(F.lit(1)).alias("own"))
    sources = (sources.join(sums, "source_id", "left").join(langs, "lang_id", "left")
               .fillna(0, ["terms", "own", "lang_terms", "kinds"]))
    # `none` is the share of a term that the source never uses.
    sources = small(stored(sources.withColumn("none", F.when(F.col("kinds") > 0, _share("0", "terms"))), "source-sizes"),
                    BROADCAST_SOURCES)
    shares = kept.join(sources.drop("lang_id"), "source_id").withColumn("p", _share("n", "terms"))
    names = sources.select("source_id", "lang", "source")
    return _distances(shares, sources, names).unionByName(_leading_terms(shares, texts, names, top))


def _leading_terms(shares: DataFrame, texts: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """The terms by which each source stands out most; only those get their text back."""
    by_value = Window.partitionBy("source_id").orderBy(F.desc("value"))
    most = (shares.withColumn("q", _share("in_lang", "lang_terms")).filter("p > q")
            .select("source_id", "digest", "split", _apart("p", "q").alias("value"))
            .withColumn("rank", F.rank().over(by_value)).filter(F.col("rank") <= top))  # with all that tie for the last
    named = most.join(texts, "digest").withColumn("item", F.when(F.col("split") == "", F.col("low")).otherwise(F.col("split")))
    ranked = named.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item")))
    return ranked.filter(F.col("rank") <= top).join(names, "source_id").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")


def _distances(shares: DataFrame, sources: DataFrame, names: DataFrame) -> DataFrame:
    """The distance of each two sources of a language.

    Terms that only one of them uses, or neither, have the same few shares over
    and over, and are counted by share.  Only terms that both use are compared
    one by one; what the counting had assumed for them is taken off again.
    """
    keys = ["source_id", "other_id"]
    other = sources.select("lang_id", F.col("source_id").alias("other_id"), F.col("none").alias("other_none"),
                           F.col("own").alias("other_own"))
    neither = sources.join(other, "lang_id").filter("source_id < other_id").select(
        *keys, F.coalesce((F.col("kinds") - F.col("own") - F.col("other_own")) * _apart("none", "other_none"),
                          F.lit(0)).alias("value"))

    one = shares.groupBy("lang_id", "source_id", "p").agg(F.count(F.lit(1)).alias("times")).join(other, "lang_id")
    one = (one.filter("source_id <> other_id").withColumn("value", F.col("times") * _apart("p", "other_none"))
           .select(F.least(*keys).alias(keys[0]), F.greatest(*keys).alias(keys[1]), "value"))

    of_term = ["lang_id", "digest", "split"]
    mine = shares.select(*of_term, "source_id", "p", "none")
    theirs = shares.select(*of_term, F.col("source_id").alias("other_id"), F.col("p").alias("q"),
                           F.col("none").alias("other_none"))
    both = mine.join(theirs, of_term).filter("source_id < other_id").select(*keys, (
        _apart("p", "q") - _apart("p", "other_none") - _apart("none", "q") + _apart("none", "other_none")).alias("value"))

    total = [part.groupBy(*keys).agg(F.sum("value").alias("value")) for part in (neither, one, both)]
    total = total[0].union(total[1]).union(total[2]).groupBy(*keys).agg(F.sum("value").alias("value"))
    each = total.select(F.inline(F.array(F.struct(F.col(keys[0]).alias("source_id"), F.col(keys[1]).alias("other_id"), "value"),
                                         F.struct(F.col(keys[1]).alias("source_id"), F.col(keys[0]).alias("other_id"), "value"))))
    named = each.join(names, "source_id").join(
        names.select(F.col("source_id").alias("other_id"), F.col("source").alias("item")), "other_id")
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranking).alias("rank"))
