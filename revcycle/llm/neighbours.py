"""Find nearest vectors through graphs that link each vector to near ones.

Spark deals the vectors at random into segments that fit one task.  Each
segment gets a graph.  It starts from near pairs within blocks along random
paths through space, and improves by a simple observation: a neighbour of a
neighbour is likely to be a neighbour.  Every round looks there and keeps every
vector's best, until little changes.

A query visits every segment and walks its graph greedily, always on from the
nearest vectors it has met, until those lead nowhere new.  How wide a walk that
takes depends on the vectors.  So every segment compares some answers with those
of a full scan of its vectors, and widens the walks until enough of them agree.
The nearest of a segment's vectors move on, with their exact cosines, and the
best of all segments remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINKS = 20  # neighbours that a graph keeps per vector, in either direction
BLOCK = 64  # vectors compared with each other at the start, per path
PATHS = 4
# A round that changes a smaller share of all links is the last.
SETTLED = 0.02
POOL = 64  # nearest vectors that a query keeps at first while it walks
AHEAD = 16  # of these, how many it walks on from at a time
# Share of a segment's true neighbours to find, as measured on `MEASURED` queries.
RECALL = 0.92
MEASURED = 200

# Segments have this many vectors at least, then grow so that their number stays, as each query visits all; the
# largest still fit a task.
LEAST_SEGMENT = 4096
SEGMENTS = 32
LARGEST_SEGMENT = 1 << 18


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The cosine of the angle between the vectors of each row, in double precision."""
    x, y = (v.astype(np.float64) for v in (x, y))
    x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))  # no square over- or underflows
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors as single-precision rows of length 1."""
    rows = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _places(groups: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, within its run of equal elements."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])[:len(groups)])
    return np.arange(len(groups)) - np.repeat(first, np.diff([*first, len(groups)]))


class Graph:
    """Links from each vector (a row of length 1) to its nearest others, as far as they were found."""

    def __init__(self, rows: np.ndarray, links: int = LINKS, block: int = BLOCK):
        self.rows, self.random = rows, np.random.default_rng(0)
        self.links = min(links, len(rows) - 1)
        self.near = np.empty((len(rows), self.links), np.float32)
        self.ways = np.zeros((len(rows), 0), np.int32)
        if self.links:
            self.ways = self._nearest(np.hstack([self._along(max(block, links + 1)) for _ in range(PATHS)]).__getitem__)
            while self._improve() > SETTLED * self.ways.size:
                pass
            self.ways = self._both_ways()
        self.entries = self.random.permutation(len(rows))

    def _along(self, block: int) -> np.ndarray:
        """For each vector, the nearest among those that follow each other on a random path through space.

        A vector's place on the path says on which side of some random planes it lies.
        """
        planes = self.random.normal(size=(self.rows.shape[1], 24)).astype(np.float32)
        sides = np.logical_xor.accumulate(self.rows @ planes > 0, axis=1)  # so next places differ in few
        path, found = np.argsort(sides @ (1 << np.arange(24)[::-1])), np.empty((len(self.rows), self.links), np.int32)
        for ids in np.array_split(path, max(1, len(path) // block)):
            near = self.rows[ids] @ self.rows[ids].T
            np.fill_diagonal(near, -np.inf)
            found[ids] = ids[np.argpartition(-near, self.links - 1, axis=1)[:, :self.links]]
        return found

    def _nearest(self, met) -> np.ndarray:
        """The nearest of the vectors that `met` names for some rows at a time."""
        best = np.empty((len(self.rows), self.links), np.int32)
        for own in np.array_split(np.arange(len(self.rows)), -(-len(self.rows) // 64)):
            ids = np.sort(met(own), axis=1)
            near = (self.rows[ids] @ self.rows[own][:, :, None])[:, :, 0]
            near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
            near[ids == own[:, None]] = -np.inf
            first = np.argpartition(-near, self.links - 1, axis=1)[:, :self.links]
            best[own], self.near[own] = np.take_along_axis(ids, first, 1), np.take_along_axis(near, first, 1)
        return best

    def _both_ways(self) -> np.ndarray:
        """Each vector's links, and the nearest that lead to it."""
        to, near = self.ways.ravel(), self.near.ravel()
        order = np.lexsort((-near, to))
        place, back = _places(to[order]), self.ways.copy()
        few = place < self.links
        back[to[order][few], place[few]] = order[few] // self.links
        return np.hstack([self.ways, back])

    def _improve(self) -> int:
        """Link to nearer neighbours of neighbours; returns how many links changed."""
        old, both = self.ways, self._both_ways()
        self.ways = self._nearest(lambda own: np.hstack([old[own], old[both[own]].reshape(len(own), -1)]))
        return sum(int((new[:, :, None] != had[:, None, :]).all(axis=2).sum()) for new, had in
                   zip(np.array_split(self.ways, -(-len(old) // 4096)), np.array_split(old, -(-len(old) // 4096))))

    def walk(self, queries: np.ndarray, pool: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest `pool` vectors that each query meets, nearest first, and how near they are."""
        start, size = self.entries[:pool], len(self.rows)
        near = queries @ self.rows[start].T
        order = np.argsort(-near, axis=1)
        ids, near = start[order], np.take_along_axis(near, order, 1)
        walked, seen = np.zeros(ids.shape, bool), np.zeros((len(queries), size), bool)
        seen[:, start] = True
        while not walked.all():
            ahead = np.argsort(walked, axis=1, kind="stable")[:, :AHEAD]
            a, at = np.nonzero(~np.take_along_axis(walked, ahead, 1))
            np.put_along_axis(walked, ahead, True, 1)
            b = self.ways[ids[a, ahead[a, at]]]
            a = np.repeat(a, b.shape[1])
            new = ~seen[a, b.ravel()]
            pairs = np.sort(a[new] * size + b.ravel()[new])
            a, b = np.divmod(pairs[_places(pairs) == 0], size)
            if not len(a):
                continue
            seen[a, b] = True
            place = _places(a)
            more, nearer = np.zeros((len(ids), place.max() + 1), ids.dtype), np.full((len(ids), place.max() + 1), -np.inf, np.float32)
            more[a, place], nearer[a, place] = b, np.einsum("ij,ij->i", queries[a], self.rows[b])
            ids, near = np.hstack([ids, more]), np.hstack([near, nearer])
            walked = np.hstack([walked, np.zeros(more.shape, bool)])
            best = np.argsort(-near, axis=1, kind="stable")[:, :len(start)]
            ids, near, walked = (np.take_along_axis(x, best, 1) for x in (ids, near, walked))
        return ids, near


class Segment:
    """Vectors with ids, to be searched through a graph in which equal vectors are one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most: int, pool: int, block: int):
        whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))
        _, first, node = np.unique(whole.ravel(), return_index=True, return_inverse=True)
        self.vectors, self.most, self.pool = vectors[first], most, max(pool, 2 * most + 1)
        order = np.lexsort((ids, node))
        once = np.concatenate([[True], (np.diff(ids[order]) != 0) | (np.diff(node[order]) != 0)])
        self.ids, node = ids[order][once], node[order][once]
        self.first = np.searchsorted(node, np.arange(len(first) + 1))
        self.graph, self.measured = Graph(_directions(self.vectors), block=block), False

    def _measure(self, queries: np.ndarray) -> None:
        """Widen the walks until they find enough of what a full scan finds."""
        near = queries @ self.graph.rows.T
        most = min(self.most + 1, near.shape[1])
        least = -np.partition(-near, most - 1, axis=1)[:, most - 1:most]
        while self.pool < near.shape[1]:
            if (self.graph.walk(queries, self.pool)[1][:, :most] >= least - 1e-6).mean() >= RECALL:
                break
            self.pool += self.pool // 2
        self.measured = True

    def search(self, asking: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        """(a, b, near) for the nearest `most` vectors b of each query a but itself."""
        if not self.measured:
            self._measure(_directions(vectors[:MEASURED]))
        at_once = max(1, min(512, (1 << 25) // len(self.vectors)))
        for asking, vectors in zip(*(np.split(x, range(at_once, len(x), at_once)) for x in (asking, vectors))):
            nodes = self.graph.walk(_directions(vectors), self.pool)[0][:, :2 * self.most + 1]
            a, b = np.repeat(np.arange(len(asking)), nodes.shape[1]), nodes.ravel()
            near = cosines(vectors[a], self.vectors[b])
            # Of equal vectors, those with the least ids, and one more as the query may be among them.
            copies = np.minimum(np.diff(self.first)[b], self.most + 1)
            a, near, b = np.repeat(a, copies), np.repeat(near, copies), np.repeat(self.first[b], copies)
            b = self.ids[b + np.arange(len(b)) - np.repeat(np.cumsum(copies) - copies, copies)]
            other = asking[a] != b
            a, b, near = a[other], b[other], near[other]
            order = np.lexsort((b, -near, a))
            order = order[_places(a[order]) < self.most]
            yield pa.RecordBatch.from_arrays([pa.array(asking[a[order]]), pa.array(b[order]), pa.array(near[order])],
                                             ["a", "b", "near"])


def _search_segments(given: DataFrame, count: int, most: int, pool: int) -> DataFrame:
    """(a, b, near) with the nearest `most` vectors b of each query a in every segment."""
    size = min(LARGEST_SEGMENT, max(LEAST_SEGMENT, count // SEGMENTS))
    segments, block = -(-count // size), BLOCK

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, segment = [], None
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0).to_numpy()
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            begin = len(ids) - batch.column(2).true_count  # queries come after all vectors
            if begin:
                held.append((ids[:begin], vectors[:begin]))
            if begin < len(ids) and held:
                segment, held = Segment(*map(np.concatenate, zip(*held)), most, pool, block), []
            if begin < len(ids) and segment:
                yield from segment.search(ids[begin:], vectors[begin:])

    order = F.xxhash64("id")
    vectors = given.select("id", "vector", F.lit(False).alias("asks"), F.pmod(order, F.lit(segments)).alias("segment"))
    queries = given.filter("asks").select("id", "vector", "asks", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    return (vectors.union(queries).repartitionById(segments, F.col("segment").cast("int"))
            .sortWithinPartitions("asks", order, "id").select("id", "vector", "asks")
            .mapInArrow(search, "a long, b long, near double"))


def nearest(table: DataFrame, is_query: Column, most: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", pool: int = POOL) -> DataFrame:
    """The nearest `most` other vectors of each row for which `is_query` holds.

    Returns query_id, rank (from 1), the neighbour's id under `id_col`, and
    score, the cosine in double precision, nearest first and ties by smaller
    id.  Vectors that are null or zero, or have a null or non-finite component,
    take no part, nor do rows without an id or vectors of another size than
    most have.  Ids are whole numbers and unique.  The search is approximate:
    it can miss a neighbour.  Walks start with a pool of `pool` vectors, which
    grows until the share `RECALL` is found.
    """
    given = table.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    given = given.filter(F.size("vector") == (size["size"] if size else 0))
    found = _search_segments(given, size["count"] if size else 1, most, pool)
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    best = (found.groupBy("a", "b").agg(F.max("near").alias("near"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most))
    return best.select(F.col("a").alias("query_id"), "rank", F.col("b").alias(id_col), F.col("near").alias("score"))
