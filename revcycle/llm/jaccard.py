"""Group documents whose sets of word n-grams overlap almost entirely.

Two sets that are similar enough share an n-gram among the first few of each,
in any order that holds for all sets; here rare n-grams come first.  An index
lists, for each such n-gram, the sets that have it, with its place in the set.
Lists use two relations between sets:

* Places skip blocks.  Lists are cut into blocks of sets of about one size.  The
  later an n-gram stands in a set, the less can follow it, and the fewer blocks
  of larger sets the set has to meet; from a certain place on it meets none.
* Answers carry over.  In each list, every set is first compared with one
  pivot, the set where the n-gram stands earliest.  Sets similar to a pivot
  take over its answers: they are in its group, and whatever it leads to.
  Only sets of a list that are still in different groups are compared.

How many documents each one is similar to follows from the groups.  A set is
described by its difference from the first set of its group, and whether two
sets are similar is worked out from their two differences, which are short.

Equal sets count as one throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.llm.components import components
from revcycle.llm.shared import BROADCAST_IDS, keep, rows_with_ids, small
from revcycle.llm.words import SPACED, annotate, find_words, mix, run_hashes, text_slices

WORDS = 5
PERCENT = 80
# Counters for how common n-grams are.  N-grams that share one are ordered by their mean.
COUNTERS = 1 << 17
# Least size of the outlines that rule out most pairs before their sets are compared.
OUTLINE_BITS = 2048
# Sets of a group that are counted against each other at a time, and n-grams in which they differ from its first set.
BLOCK_SETS = 512
BLOCK_GRAMS = 1 << 20


def shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The set of hashed word n-grams of each text, in ascending order.

    A text of fewer words is one n-gram; a text of none has no n-grams.
    """
    for _, _, data, offsets in text_slices(texts):
        found = find_words(data, offsets, SPACED)
        values, total = found.hashes(), len(found.starts)
        starts = np.arange(max(total - words + 1, 0))
        hashes = run_hashes(values, starts, starts + words)
        for first, end in zip(found.first[:-1], found.first[1:]):
            if end - first >= words:
                yield np.unique(hashes[first:end - words + 1])
            elif end > first:
                yield run_hashes(values[first:end], np.array([0]), np.array([end - first]))
            else:
                yield np.zeros(0, np.uint64)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _set_key(values: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    with np.errstate(over="ignore"):
        parts = np.array([mix(values).sum(dtype=np.uint64) + np.uint64(len(values)),
                          mix(values * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64)])
    a, b = _signed(parts).tolist()
    return a, b


def _prefix(size: int, percent: int) -> int:
    """How many of a set's first n-grams must hold one in common with any similar set."""
    return size - -(-percent * size // 100) + 1


def _facts(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """Per document its id, set size `n` and set key (`a`, `b`); per task a row of counts instead."""
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n long, a long, b long, counts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        id_type = pa.null()
        for batch in batches:
            id_type = batch.column(0).type
            rows = []
            for values in shingles(batch.column(1), words):
                rows.append((len(values), *_set_key(values)))
                np.add.at(counts, values & np.uint64(COUNTERS - 1), 1)
            sizes, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, a, b)),
                 pa.nulls(len(rows), pa.list_(pa.int32()))], ["id", "n", "a", "b", "counts"])
        if id_type != pa.null():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), *[pa.nulls(1, pa.int64())] * 3,
                 pa.array([counts], pa.list_(pa.int32()))], ["id", "n", "a", "b", "counts"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def _how_common(facts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts: `COUNTERS` numbers, however many documents there are."""
    total = (facts.filter("counts is not null").select(F.posexplode("counts").alias("at", "n"))
             .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[total["at"].to_numpy()] = total["n"].to_numpy()
    return counts


def _index(docs: DataFrame, counts: np.ndarray, words: int, percent: int, text_col: str) -> DataFrame:
    """An index entry per n-gram among the first of each set: n-gram, place, and the set."""
    common = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in text_slices(batch.column(0)):
                grams, places, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
                for values in shingles(batch.column(0).slice(row, end - row), words):
                    if not len(values):
                        continue
                    rarity = common.value[values & np.uint64(COUNTERS - 1)]
                    first = np.argsort(rarity, kind="stable")[:_prefix(len(values), percent)]
                    grams.append(values[first])
                    places.append(np.arange(len(first)))
                    sets.append((len(first), len(values), *_set_key(values)))
                repeat, n, a, b = np.array(sets, np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(grams)), np.concatenate(places),
                     *(np.repeat(x, repeat) for x in (n, a, b))], ["gram", "place", "n", "a", "b"])

    return docs.select(F.col(text_col).alias("text")).mapInArrow(
        run, "gram long, place long, n long, a long, b long")


def _shared_entries(index: DataFrame, facts: DataFrame) -> DataFrame:
    """Index entries of n-grams that different sets have, once per set, with the set's least id."""
    shared = (index.groupBy("gram").agg(F.min("a").alias("low"), F.max("a").alias("high"))
              .filter("low < high").select("gram"))
    sets = facts.filter("n > 0 and id is not null").groupBy("a", "b").agg(F.min("id").alias("id"))
    return index.join(shared, "gram").distinct().join(sets, ["a", "b"]).select("gram", "place", "n", "id")


def _can_link(percent: int, x: str = "x", y: str = "y") -> Column:
    """Whether enough n-grams come after a common one for sets x and y to be similar."""
    rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return (100 + percent) * rest >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _pivot_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set of a list with the pivot of its block (sets of about its size)."""
    blocks = entries.withColumn("block", F.floor(F.log("n") / float(np.log(100 / percent))))
    order = F.col("place") * (1 << 40) + F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    pivots = blocks.groupBy("gram", "block").agg(
        F.min_by("id", order).alias("id"), F.min_by("n", order).alias("n"), F.min("place").alias("place"))
    return (blocks.alias("x").join(pivots.alias("y"), ["gram", "block"])
            .filter((F.col("x.id") != F.col("y.id")) & _can_link(percent))
            .select(F.col("x.id").alias("x"), F.col("y.id").alias("y")).distinct())


def _open_pairs(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list that can still be similar although no pivot put them in one group."""
    placed = entries.join(small(groups), "id", "left").withColumn("component", F.coalesce("component", "id"))
    undecided = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low < high").select("gram"))
    left = placed.join(undecided, "gram")
    block = lambda size: F.floor(F.log(size) / float(np.log(100 / percent) / 2))
    # The size of the largest set that this one can still be similar to, if what they share starts here.
    largest = F.floor((100 + percent) * (F.col("n") - F.col("place")) / percent + 1e-9) - F.col("n")
    larger = left.withColumn("block", block(F.col("n")))
    smaller = left.filter(largest >= F.col("n")).withColumn(
        "block", F.explode(F.sequence(block(F.col("n")), block(largest))))
    ordered = (F.col("y.n") < F.col("x.n")) | ((F.col("y.n") == F.col("x.n")) & (F.col("y.id") < F.col("x.id")))
    return (larger.alias("x").join(smaller.alias("y"), ["gram", "block"])
            .filter(ordered & (F.col("x.component") != F.col("y.component")) & _can_link(percent))
            .select(F.greatest("x.id", "y.id").alias("x"), F.least("x.id", "y.id").alias("y")).distinct())


def _outline(values: np.ndarray) -> bytes:
    """For each of at least as many places as n-grams, whether an odd number of them falls on it."""
    size = max(OUTLINE_BITS, 1 << len(values).bit_length())
    fallen = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(fallen % 2 == 1).tobytes()


def _places_apart(x: bytes, y: bytes) -> int:
    """In how many places two outlines differ: at most the number of n-grams that only one set has.

    The places of a longer outline are folded onto those of a shorter one.
    """
    size = min(len(x), len(y))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(o, np.uint8).reshape(-1, size), axis=0) for o in (x, y))
    return int.from_bytes((a ^ b).tobytes()).bit_count()


def _with_sides(pairs: DataFrame, docs: DataFrame, start: Callable, schema: str, id_col: str,
                text_col: str) -> DataFrame:
    """Add what `start` makes of the texts to both sides of each pair, as `of_x` and `of_y`.

    Only the documents that the pairs name are worked on.  Up to `BROADCAST_IDS` pairs go to
    where the x side is, so that only that side of each pair moves, to meet the y side.
    """
    named = keep(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct())
    texts = rows_with_ids(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", named)
    made = keep(annotate(texts, "text", start, f"made {schema}", ["id"]))
    y_side = rows_with_ids(made, "id", pairs.select(F.col("y").alias("id")).distinct())
    if pairs.count() <= BROADCAST_IDS:
        pairs = F.broadcast(pairs)
    return (made.select(F.col("id").alias("x"), F.col("made").alias("of_x")).join(pairs, "x")
            .join(y_side.select(F.col("id").alias("y"), F.col("made").alias("of_y")), "y"))


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int, id_col: str,
           text_col: str) -> DataFrame:
    """Those of the pairs (x, y) whose sets are similar, checked on the sets themselves.

    Where outlines differ in too many places already, the sets are never brought together.
    """
    def outlines():
        return lambda texts: [[(len(v), _outline(v)) for v in shingles(texts, words)]]

    def sets():
        return lambda texts: [[v.tobytes() for v in shingles(texts, words)]]

    @F.udf("boolean", useArrow=True)
    def possible(n: int, x: bytes, y: bytes) -> bool:
        return (100 + percent) * _places_apart(x, y) <= (100 - percent) * n

    @F.udf("boolean", useArrow=True)
    def similar(x: bytes, y: bytes) -> bool:
        a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    outlined = _with_sides(pairs, docs, outlines, "struct<n:long,bits:binary>", id_col, text_col)
    likely = keep(outlined.filter(possible(F.col("of_x.n") + F.col("of_y.n"), "of_x.bits", "of_y.bits"))
                  .select("x", "y"))
    return _with_sides(likely, docs, sets, "binary", id_col, text_col).filter(similar("of_x", "of_y")).select(
        F.col("x").alias("a"), F.col("y").alias("b"))


def _similar_copies(sets: pa.Table, percent: int, across: bool) -> np.ndarray:
    """For each set, the copies of all others that are similar to it; with `across`, of those in the other block."""
    apart = [np.frombuffer(x, np.uint64) for x in sets["apart"].to_pylist()]
    n, copies, block = (sets[c].to_numpy() for c in ("n", "copies", "block"))
    size = np.array([len(x) for x in apart])
    _, gram, times = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    which = np.flatnonzero(times[gram] > 1)  # an n-gram that only one set has is in no overlap
    which = which[np.argsort(gram[which], kind="stable")]
    row, (kinds, column) = np.repeat(np.arange(len(n)), size)[which], np.unique(gram[which], return_inverse=True)
    both, width = np.zeros((len(n), len(n))), 4096
    for first in range(0, len(kinds), width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(n), width), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        both += has @ has.T
    total = n[:, None] + n
    shared = (total - (size[:, None] + size - 2 * both)) / 2
    similar = (shared > 0) & (100 * shared >= percent * (total - shared))
    np.fill_diagonal(similar, False)
    if across:
        similar &= block[:, None] != block
    return similar @ copies


def _links_to_others(sets: DataFrame, docs: DataFrame, words: int, percent: int, id_col: str,
                     text_col: str) -> DataFrame:
    """For sets (`a`, `b`) with others in their component: `links`, the documents that have a similar other set.

    A large component is cut into blocks, and each two blocks are counted apart,
    so no task holds more than two, and no pair is ever a row.
    """
    def start():
        def describe(texts):
            made = [(*_set_key(v), v.tobytes()) for v in shingles(texts, words)]
            return list(zip(*made)) if made else [[], [], []]
        return describe

    def grams(known: DataFrame) -> DataFrame:
        texts = rows_with_ids(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id",
                              known.select(F.col("least").alias("id")).distinct())
        made = annotate(texts, "text", start, "a long, b long, grams binary", ["id"])
        return made.join(small(known), ["a", "b"]).filter("id = least")

    @F.udf("binary", useArrow=True)
    def difference(x: bytes, y: bytes) -> bytes:
        return np.setxor1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True).tobytes()

    def count(key: tuple, unit: pa.Table) -> pa.Table:
        links = _similar_copies(unit, percent, key[1].as_py() != key[2].as_py())
        return pa.table({"a": unit["a"], "b": unit["b"], "links": pa.array(links, pa.int64())})

    several = sets.groupBy("component").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = keep(sets.join(several.select("component"), "component"))
    first = members.filter("least = component").dropDuplicates(["component"])
    apart = keep(grams(members).join(grams(first).select("component", F.col("grams").alias("of_first")), "component")
                 .select("component", "a", "b", "n", "copies", difference("grams", "of_first").alias("apart"))
                 .dropDuplicates(["a", "b"]))
    blocks = apart.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.octet_length("apart")) / (8 * BLOCK_GRAMS))).alias("blocks"))
    units = (apart.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("a", "b"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (units.groupBy("component", "low", "high").applyInArrow(count, "a long, b long, links long")
            .groupBy("a", "b").agg(F.sum("links").alias("links")))


def group_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                  text_col: str = "text", count_links: bool = False) -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles`, and `component_id`.

    With `count_links` also `n_links`: how many other rows with an id have an
    equal or similar set (null for rows without an id).

    Documents link when the sets of their word n-grams have `percent` of their
    union in common; `component_id` is the least id that links lead to, the
    document's own included.  Words end at white space, and A-Z equal a-z.  A
    text of fewer words than `words` is one n-gram.  A null or empty text, or
    one of white space, has an empty set and links with nothing.  Rows that
    repeat an id are one document.  Rows without an id join the component of
    an equal set, if there is one, and link nothing.
    """
    facts = keep(_facts(docs, words, id_col, text_col))
    index = _index(docs, _how_common(facts), words, percent, text_col)
    entries = keep(_shared_entries(index, facts))

    tried = keep(_pivot_pairs(entries, percent))
    links = keep(_links(tried, docs, words, percent, id_col, text_col))
    groups = components(links)
    left = keep(_open_pairs(entries, groups, percent).join(tried, ["x", "y"], "left_anti"))
    groups = components(links.union(_links(left, docs, words, percent, id_col, text_col)))

    sets = (facts.filter("n > 0").groupBy("a", "b")
            .agg(F.min("id").alias("least"), F.min("n").alias("n"), F.count("id").alias("copies"))
            .join(groups.withColumnRenamed("id", "least"), "least", "left")
            .select("a", "b", "n", "least", "copies", F.coalesce("component", "least").alias("component")))
    result = {id_col: F.col("id"), "n_shingles": F.col("n"), "component_id": F.coalesce("component", "id")}
    if count_links:
        sets = keep(sets)
        others = _links_to_others(sets.filter("least is not null"), docs, words, percent, id_col, text_col)
        sets = sets.join(others, ["a", "b"], "left")
        result["n_links"] = F.when(F.col("id").isNotNull(), F.coalesce(
            F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)))
    found = facts.filter("n is not null").join(sets.drop("n"), ["a", "b"], "left")
    return found.select(*[value.alias(name) for name, value in result.items()])
