"""Nearest neighbours through a hierarchical k-means tree searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.llm.storage import stored

#: Rows per block; a pair of blocks is compared in one step.
BLOCK = 1024
#: Hits that a task gathers before it sorts out the nearest.
HELD = 1_000_000


class Node(NamedTuple):
    """A cell of the tree: its children with their centres, or the number of its leaf."""

    centres: np.ndarray
    children: list
    leaf: int


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each point's nearest one."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(steps):
        nearest = assign(points, centres)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres, assign(points, centres)


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


class Tree:
    """Splits ``points`` into ``branches`` cells, and those again, down to ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, branches: int, leaf_size: int, seed: int = 7):
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(points, branches, leaf_size)

    def _grow(self, points: np.ndarray, branches: int, leaf_size: int) -> Node:
        if len(points) > leaf_size:
            centres, nearest = k_means(points, min(branches, len(points)), self._rng)
            used = np.unique(nearest)
            if len(used) > 1:
                return Node(centres[used], [self._grow(points[nearest == c], branches, leaf_size) for c in used], -1)
        self.leaves += 1
        return Node(np.empty((0, points.shape[1])), [], self.leaves - 1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        out, open_cells = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while open_cells:
            node, rows = open_cells.pop()
            if not node.children:
                out[rows] = node.leaf
            elif len(rows):
                nearest = assign(points[rows], node.centres)
                open_cells += [(child, rows[nearest == c]) for c, child in enumerate(node.children)]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those of the nearest cell in the queue first."""
        queue, order = [(0.0, 0, self.root)], 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                yield node.leaf
            for distance, child in zip(((node.centres - query) ** 2).sum(1), node.children, strict=True):
                heapq.heappush(queue, (float(distance), order, child))
                order += 1


def nearest(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, point row, distance) of each query's ``k`` nearest points with another id, ties to smaller ids.

    Of points that share an id, only the nearest counts. A matrix product finds who
    may be among the ``k``; those are measured exactly.
    """
    if not len(queries) or not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    norms, own = (points**2).sum(1), (queries**2).sum(1)
    rough = own[:, None] + norms - 2 * queries @ points.T
    rough[query_ids[:, None] == ids] = np.inf
    by_id = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(ids[by_id]) != 0))
    repeated = len(starts) < len(ids)
    each = np.minimum.reduceat(rough[:, by_id], starts, axis=1) if repeated else rough
    last = min(k, len(starts)) - 1
    bound = np.partition(each, last, axis=1)[:, last]
    error = 1e-12 * (own + norms.max())
    q, p = np.nonzero((rough <= (bound + error)[:, None]) & np.isfinite(rough))
    distance = np.empty(len(q))
    for at in range(0, len(q), 1 << 16):
        some = slice(at, at + (1 << 16))
        distance[some] = np.sqrt(((queries[q[some]] - points[p[some]]) ** 2).sum(1))
    if repeated:
        order = np.lexsort((distance, ids[p], q))
        q, p, distance = q[order], p[order], distance[order]
        first = np.ones(len(q), bool)
        first[1:] = (q[1:] != q[:-1]) | (ids[p[1:]] != ids[p[:-1]])
        q, p, distance = q[first], p[first], distance[first]
    order = np.lexsort((ids[p], distance, q))
    q, p, distance = q[order], p[order], distance[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], p[rank < k], distance[rank < k]


def closest(hits: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of hits (query ids, ids, distances, and what else belongs to them), each query's ``k`` nearest.

    An id counts once, ties go to smaller ones.
    """
    query_ids, ids, distance = hits[:3]
    order = np.lexsort((distance, ids, query_ids))
    query_ids, ids = query_ids[order], ids[order]
    once = np.ones(len(ids), bool)
    once[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids, ids, distance, *more = (column[order][once] for column in hits)
    order = np.lexsort((ids, distance, query_ids))
    sorted_ids = query_ids[order]
    order = order[np.arange(len(order)) - np.searchsorted(sorted_ids, sorted_ids) < k]
    return [column[order] for column in (query_ids, ids, distance, *more)]


def leaf_visits(rows: DataFrame, tree: Tree, probes: np.ndarray, probe_ids: np.ndarray, k: int, recall: float) -> int:
    """How many leaves to visit so that ``recall`` of the ``k`` true neighbours of the probes, among all ``rows``, is met."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((tree, probes, probe_ids))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a task that lie nearest to each probe, with their leaves."""
        tree, probes, probe_ids = shared.value
        best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
        for batch in batches:
            points, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            for at in range(0, len(ids), BLOCK):
                some = slice(at, at + BLOCK)
                q, p, distance = nearest(probes, probe_ids, points[some], ids[some], k)
                new = [q, ids[some][p], distance, tree.leaf_of(points[some][p])]
                best = closest([np.concatenate(x) for x in zip(best, new, strict=True)], k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["probe", "vec_id", "score", "leaf"])

    near = rows.select("vec_id", "embedding").mapInArrow(meet, "probe long, vec_id long, score double, leaf long")
    near = near.groupBy("probe", "vec_id").agg(F.min(F.struct("score", "leaf")).alias("hit"))
    rank = F.row_number().over(Window.partitionBy("probe").orderBy("hit.score", "vec_id"))
    found = near.withColumn("rank", rank).where(F.col("rank") <= k).select("probe", "hit.leaf").toPandas()
    needed = []
    for probe, leaves in found.groupby("probe")["leaf"]:
        place = np.empty(tree.leaves, np.int64)
        place[list(tree.best_bins(probes[probe]))] = np.arange(tree.leaves)
        needed.extend(place[leaves.to_numpy()])
    return int(np.sort(needed)[int(np.ceil(recall * len(needed))) - 1]) + 1 if needed else 1


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def search(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    probes: int = 300,
    branches: int = 16,
    leaf_size: int = 40,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each row of ``vectors`` for which ``is_query`` holds.

    The tree is fitted on ``sample_rows`` rows, and all rows are filed under its
    leaves. A query visits as many leaves as it takes to meet ``recall`` of the true
    neighbours of ``probes`` rows, which are compared with the whole table for that,
    so recall holds at any size. Rows and queries of a leaf meet in
    blocks of ``BLOCK``, so a crowded leaf spreads over many tasks.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``. Null or zero vectors, those with null or non-finite
    components and those of another length than most of the sample take no
    part. Rows with the query's own id are no candidates; rows that share an id
    count once, at their smallest distance. No usable rows give none. Columns besides ``vec_id`` and ``embedding`` are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    drawn = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(sample_rows).toPandas()
    chosen = drawn["embedding"]
    found = "query_id long, vec_id long, score double"
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = chosen.map(len)
    size = int(sizes.mode()[0])
    sample = np.stack(chosen[sizes == size].to_list())
    tree = Tree(sample, branches, leaf_size)
    alike = rows.where(F.size("embedding") == size)
    visits = leaf_visits(alike, tree, sample[:probes], drawn["vec_id"][sizes == size].to_numpy()[:probes], k, recall)
    fitted = spark.sparkContext.broadcast((tree, visits))

    filed = pa.schema([("leaf", pa.int32()), ("asks", pa.bool_()), ("ids", pa.binary()), ("points", pa.binary())])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, visits = fitted.value
        for batch in batches:
            points, ids = matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            leaves = [tree.leaf_of(points)]
            for point in points[asks]:
                leaves.append(np.array([leaf for leaf, _ in zip(tree.best_bins(point), range(visits), strict=False)]))
            row = np.concatenate([np.arange(len(points)), np.repeat(np.flatnonzero(asks), [len(x) for x in leaves[1:]])])
            asked = np.arange(len(row)) >= len(points)
            leaf = np.concatenate(leaves)
            for is_asked in (False, True):
                for number in np.unique(leaf[asked == is_asked]):
                    own = row[(asked == is_asked) & (leaf == number)]
                    for at in range(0, len(own), BLOCK):
                        some = own[at : at + BLOCK]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "leaf": [int(number)],
                                "asks": [is_asked],
                                "ids": [ids[some].astype("<i8").tobytes()],
                                "points": [points[some].astype("<f8").tobytes()],
                            },
                            filed,
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of each query among all leaves that a task has; it passes on what it held at ``HELD`` hits."""
        best, new, held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)], [], 0
        for batch in batches:
            for query_ids, queries, ids, points in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                queries = np.frombuffer(queries, "<f8").reshape(len(query_ids), -1)
                q, p, distance = nearest(queries, query_ids, np.frombuffer(points, "<f8").reshape(len(ids), -1), ids, k)
                new.append([query_ids[q], ids[p], distance])
                held += len(q)
                if held > HELD:
                    best, new, held = closest([np.concatenate(x) for x in zip(best, *new, strict=True)], k), [], 0
                    if len(best[0]) > HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])
                        best = [x[:0] for x in best]
        best = closest([np.concatenate(x) for x in zip(best, *new, strict=True)], k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    blocks = stored(alike.mapInArrow(file, "leaf int, asks boolean, ids binary, points binary"))
    asking = blocks.where("asks").select("leaf", F.col("ids").alias("query_ids"), F.col("points").alias("queries"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def met(queries: DataFrame) -> DataFrame:
        """The nearest rows of the queries among those filed under the same leaves."""
        pairs = queries.join(blocks.where("not asks"), "leaf").select("query_ids", "queries", "ids", "points")
        near = pairs.mapInArrow(compare, found).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    ranked = stored(met(asking))
    # copies of one id may fill all leaves that a query visits; such a query then visits every leaf
    full = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = alike.where("asks").join(full, "vec_id", "left_anti")
    each = short.select(
        F.explode(F.sequence(F.lit(0), F.lit(tree.leaves - 1))).alias("leaf"), F.col("vec_id"), "embedding"
    ).mapInArrow(one_by_one, "leaf int, query_ids binary, queries binary")
    ranked = ranked.join(full, F.col("query_id") == full["vec_id"], "left_semi").unionByName(met(each))
    return ranked.select("query_id", "rank", "vec_id", "score")


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``leaf, vec_id, embedding`` as blocks of one query each."""
    for batch in batches:
        ids, points = batch.column("vec_id").to_numpy().astype("<i8"), matrix(batch.column("embedding"))
        columns = [batch.column("leaf"), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([p.tobytes() for p in points], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["leaf", "query_ids", "queries"])
