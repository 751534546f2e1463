"""Hard negatives for contrastive training, read from blocks along a Hilbert curve.

Each block of rows comes with the smallest and largest value of every dimension.
From these follows between which bounds an anchor's scores lie in the block, so
an anchor meets only blocks that can hold scores it still looks for.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.llm.hilbert import curve_keys
from revwell.llm.storage import stored

#: Rows per block, and per region: consecutive blocks that one task reads.
BLOCK, REGION = 1024, 4096
#: Regions at most, however many rows there are; their bounds are sent to every task.
REGIONS = 4096
#: Ranges of scores that meet a block at a time.
RANGES = 2048
#: Steps per dimension on the curve, as a power of two.
BITS = 3

FOUND = "anchor_id long, mark long, vec_id long, score long"


class Wanted(NamedTuple):
    """Anchors, and for some of them (``of``) a range of scores that is looked for under ``mark``.

    Of scores equal to ``low``, only those of ids up to ``last`` count.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    of: np.ndarray
    mark: np.ndarray
    low: np.ndarray
    last: np.ndarray
    high: np.ndarray

    def some(self, ranges: np.ndarray) -> Wanted:
        """Only these ranges, with their anchors."""
        anchors, of = np.unique(self.of[ranges], return_inverse=True)
        of_ranges = (x[ranges] for x in (self.mark, self.low, self.last, self.high))
        return Wanted(self.ids[anchors], self.labels[anchors], self.points[anchors], of, *of_ranges)


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def score_bounds(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each point with any vector between ``low`` and ``high``."""
    above, below = np.maximum(points, 0), np.minimum(points, 0)
    return above @ low.T + below @ high.T, above @ high.T + below @ low.T


def whole_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """``vec_id, label, asks, point`` of the rows that take part; components are scaled and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.col("embedding").cast("array<double>"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    point = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select("vec_id", "label", "asks", point.alias("point"))


def dimension_ranges(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every dimension."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(p.min(0), p.max(0)) for b in batches if b.num_rows and (p := matrix(b.column(0))).size]
        if parts:
            low, high = np.min([p[0] for p in parts], 0), np.max([p[1] for p in parts], 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["d", "low", "high"])

    found = rows.select("point").mapInArrow(measure, "d long, low double, high double")
    ranges = found.groupBy("d").agg(F.min("low"), F.max("high")).orderBy("d").collect()  # one row per dimension
    return np.array([r[1] for r in ranges]), np.array([r[2] for r in ranges])


def curve_blocks(rows: DataFrame, regions: int) -> DataFrame:
    """``rows`` in blocks along the curve, in ``regions`` of about equal size; a row without ``rows`` sums up its region."""
    low, high = dimension_ranges(rows)
    step = np.maximum(high - low, 1e-9) / (1 << BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.minimum((matrix(batch.column("point")) - low) // step, (1 << BITS) - 1)
                keys = [k.tobytes() for k in curve_keys(cells, BITS)]
                yield batch.append_column("key", pa.array(keys, pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, least, most = None, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                points, region = matrix(some.column("point")), some.column("region")[0].as_py()
                least.append(points.min(0))
                most.append(points.max(0))
                ids, labels = (some.column(c).to_numpy() for c in ("vec_id", "label"))
                yield block(region, least[-1], most[-1], pickle.dumps((ids, labels, points)))
        if region is not None:
            yield block(region, np.min(least, 0), np.max(most, 0), None)

    def block(region: int, low: np.ndarray, high: np.ndarray, rows: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"region": region, "low": low.tolist(), "high": high.tolist(), "rows": rows}], schema)

    schema = pa.schema([("region", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("rows", pa.binary())])
    placed = rows.select("vec_id", "label", "point").mapInArrow(place, "vec_id long, label long, point array<double>, key binary")
    # the id parts equal vectors, so that no region holds more than its share
    ordered = placed.repartitionByRange(regions, "key", "vec_id").sortWithinPartitions("key", "vec_id")
    return ordered.select("vec_id", "label", "point", F.spark_partition_id().alias("region")).mapInArrow(
        pack, "region int, low array<double>, high array<double>, rows binary"
    )


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each anchor and mark with their ``rank``, ties to smaller ids."""
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def first_in_ranges(anchors: DataFrame, ranges: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, mark, vec_id, score, rank``: the ``k`` best rows for each range of scores.

    ``ranges`` has ``anchor_id, mark, low, high``. Every anchor first reads the
    region whose bounds promise it the highest scores. What it finds there raises
    ``low``, and of the other regions it reads those that may hold more.
    """
    zones = blocks.where("rows is null").select("region", "low", "high").orderBy("region").collect()  # at most REGIONS, or the session's partitions
    bounds = anchors.sparkSession.sparkContext.broadcast(tuple(np.array([z[i] for z in zones]) for i in range(3)))
    wanted = anchors.join(ranges, "anchor_id").withColumn("last", F.lit(2**63 - 1))

    def choose(first: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            region, low, high = bounds.value
            for batch in (b.slice(at, RANGES) for b in batches for at in range(0, b.num_rows, RANGES)):
                ids, labels, mark, least, last, most = (batch.column(c).to_numpy() for c in ("anchor_id", "label", "mark", "low", "last", "high"))
                own = Wanted(ids, labels, matrix(batch.column("point")), np.arange(len(ids)), mark, least, last, most)
                smallest, largest = score_bounds(own.points, low, high)
                reads = np.zeros(largest.shape, bool)
                reads[np.arange(len(ids)), largest.argmax(1)] = True
                if not first:
                    reads = ~reads & (largest >= least[:, None]) & (smallest <= most[:, None])
                for at in np.flatnonzero(reads.any(0)):
                    some = own.some(np.flatnonzero(reads[:, at]))
                    yield pa.RecordBatch.from_arrays([pa.array([region[at]], pa.int32()), pa.array([pickle.dumps(some)])], ["region", "wanted"])

        return send

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, rows, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                asked = pickle.loads(wanted)
                smallest, largest = score_bounds(asked.points, np.array([low]), np.array([high]))
                may = (largest[asked.of, 0] >= asked.low) & (smallest[asked.of, 0] <= asked.high)
                if may.any():
                    yield best_in_block(asked.some(np.flatnonzero(may)), *pickle.loads(rows), k, same_label)

    def met(wanted: DataFrame, first: bool) -> DataFrame:
        sent = wanted.select("anchor_id", "label", "point", "mark", "low", "last", "high").mapInArrow(choose(first), "region int, wanted binary")
        pairs = sent.join(blocks.where("rows is not null"), "region").select("wanted", "rows", "low", "high")
        return best_of(pairs.mapInArrow(compare, FOUND), k)

    near = stored(met(wanted, True))
    full = near.where(F.col("rank") == k).select("anchor_id", "mark", F.col("score").cast("double").alias("reached"), "vec_id")
    raised = wanted.join(full, ["anchor_id", "mark"], "left").withColumns(
        {"low": F.coalesce("reached", "low"), "last": F.coalesce("vec_id", "last")}
    )
    return best_of(near.unionByName(met(raised, False)).drop("rank"), k)


def best_in_block(asked: Wanted, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, k: int, same_label: bool) -> pa.RecordBatch:
    """The ``k`` best rows of a block for each range that is looked for."""
    scores = asked.points @ points.T
    allowed = (asked.labels[:, None] == labels) == same_label
    allowed &= asked.ids[:, None] != ids
    scores[~allowed] = np.nan
    own = scores[asked.of]
    which, row = np.nonzero((own >= asked.low[:, None]) & (own <= asked.high[:, None]))
    counts = (own[which, row] > asked.low[which]) | (ids[row] <= asked.last[which])
    which, row = which[counts], row[counts]
    score = own[which, row]
    order = np.lexsort((ids[row], -score, which))
    which, row, score = which[order], row[order], score[order]
    top = np.arange(len(which)) - np.searchsorted(which, which) < k
    which, row, score = which[top], row[top], score[top].astype(np.int64)
    columns = [asked.ids[asked.of[which]], asked.mark[which], ids[row], score]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "mark", "vec_id", "score"])


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of the rows for which ``is_anchor`` holds.

    A score is the inner product of two rows' vectors, whose components are first
    multiplied by ``scale`` and rounded down; it is exact up to 2 ** 53. An
    anchor's positives are the ``positives`` best other rows of its label. For each,
    the ``negatives`` best rows of other labels are returned whose score is
    between ``least`` and ``most`` % of the positive's. Ties go to smaller ids.

    Nothing is left out: blocks are skipped only if no score in them can matter.
    Rows with a null label or id, and vectors that are null, hold null or
    non-finite components or have another length than most, take no part. Rows
    that share an anchor's id are never its partners; other repeated rows count
    one by one. No usable rows give none. Columns besides ``vec_id, embedding,
    label`` are ignored.
    """
    rows = stored(whole_vectors(vectors, is_anchor, scale))
    regions = min(REGIONS, -(-rows.count() // REGION)) or 1
    blocks = stored(curve_blocks(rows, regions))
    anchors = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "point").dropDuplicates(["anchor_id"])
    everything = anchors.select(
        "anchor_id", F.lit(0).cast("long").alias("mark"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    near = stored(first_in_ranges(anchors, everything, blocks, positives, same_label=True))
    chosen = near.select("anchor_id", F.col("vec_id").alias("mark"), F.col("score").alias("positive_score")).where("positive_score >= 0")
    ranges = chosen.select(
        "anchor_id",
        "mark",
        F.expr(f"double((positive_score * {least} + 99) div 100)").alias("low"),
        F.expr(f"double(positive_score * {most} div 100)").alias("high"),
    ).distinct()
    found = first_in_ranges(anchors, ranges, blocks, negatives, same_label=False)
    return found.join(chosen.distinct(), ["anchor_id", "mark"]).select(
        "anchor_id",
        F.col("mark").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
