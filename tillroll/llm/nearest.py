"""Exact top-k search by inner product with one KD-tree per shard.

Median splits of the widest dimension cut space into cells, and cells into shards
of bounded size. Each shard splits its vectors further into leaves with tight
bounding boxes. A query visits leaves in the order of the best score their boxes
allow and stops when that falls below its k-th score so far. Every query is
searched in one promising shard first; its k-th score there is the bar that the
box of any other cell must reach for the query to travel to its shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.order import random_place
from tillroll.llm.vectors import usable
from tillroll.plans.workspace import checkpoint_root

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 8192, 128
#: Vectors that the splits into cells are taken from, and the most cells; both bound the Spark driver's share.
SAMPLE_ROWS, MOST_CELLS = 8192, 1024
_GROUP = ["length", "shard", "part"]
_SCHEMA = "query_id long, vec_id long, score long"
#: Lower than any score; its negative is a 64-bit integer too.
_NONE = np.iinfo(np.int64).min + 1


def quantised(embedding: pa.ListArray) -> np.ndarray:
    """floor(256 x) of every component, one row per vector, as whole doubles."""
    values = embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(256 * values).reshape(len(embedding), -1)


def padded(embedding: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per vector; shorter vectors end in zeros, which add nothing to a score."""
    rows = np.zeros((len(embedding), width))
    lengths = embedding.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width)[None, :] < lengths[:, None]] = embedding.flatten().to_numpy(zero_copy_only=False)
    return rows


def _whole(embedding: pa.Array, width: int) -> np.ndarray:
    return np.floor(256 * padded(embedding, width))


@dataclass(frozen=True)
class Splits:
    """Axes and cuts of a complete binary tree, level by level. They only place vectors; any splits give right results."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int) -> Splits:
        """At least ``cells`` cells, MOST_CELLS at most, with about equally many vectors of the sample."""
        depth = int(np.ceil(np.log2(np.clip(cells, 1, MOST_CELLS))))
        axes, cuts, level = [], [], [sample]
        for _ in range(depth):
            halves = []
            for own in level:
                axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
                cut = float(np.median(own[:, axis])) if len(own) else 0.0
                axes.append(axis)
                cuts.append(cut)
                halves += [own[own[:, axis] <= cut], own[own[:, axis] > cut]]
            level = halves
        return cls(depth, np.array(axes, int), np.array(cuts))

    def cells(self, points: np.ndarray) -> np.ndarray:
        place = np.zeros(len(points), np.int32)
        for level in range(self.depth):
            node = 2**level - 1 + place
            place = 2 * place + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return place


@dataclass(frozen=True)
class Directory:
    """Box, first shard and number of shards of every cell that holds vectors."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    shards: np.ndarray

    def home(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """A shard of the cell whose middle scores best with each query."""
        cell = (queries @ (self.low / 2 + self.high / 2).T).argmax(axis=1)
        return self.first[cell] + ids % self.shards[cell]

    def others(self, queries: np.ndarray, bars: np.ndarray, homes: np.ndarray) -> list[np.ndarray]:
        """All shards but its home where a query could reach its bar."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        near = ~(bounds + 1e-9 * np.abs(bounds) + 1 < bars[:, None])
        cells = np.repeat(np.arange(len(self.first)), self.shards)  # of every shard, in order
        return [np.flatnonzero(row[cells] & (np.arange(len(cells)) != home)) for row, home in zip(near, homes)]


def _boxes(batches: Iterator[pa.RecordBatch], cells: int, width: int) -> Iterator[pa.RecordBatch]:
    """One row per cell met: the box around all boxes given for it, and how many vectors these hold."""
    low, high, held = np.full((cells, width), np.inf), np.full((cells, width), -np.inf), np.zeros(cells, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        met, starts = np.unique(cell[order], return_index=True)
        low[met] = np.minimum(low[met], np.minimum.reduceat(padded(batch["low"], width)[order], starts))
        high[met] = np.maximum(high[met], np.maximum.reduceat(padded(batch["high"], width)[order], starts))
        held[met] += np.add.reduceat(batch["n"].to_numpy()[order], starts)
    met = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays(
        [pa.array(met.astype(np.int32)), pa.array(list(low[met]), pa.list_(pa.float64())),
         pa.array(list(high[met]), pa.list_(pa.float64())), pa.array(held[met])], names=["cell", "low", "high", "n"])


def _placed(rows: DataFrame, width: int, count: int) -> tuple[DataFrame, Directory]:
    """Vectors with their shard. A cell too large for a shard, as of many equal vectors, is spread over several."""
    sample = rows.orderBy(random_place("vec_id", seed=43), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    splits = Splits.fit(padded(sample["embedding"].combine_chunks(), width), -(-count // SHARD_ROWS))

    @F.arrow_udf("int")
    def cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(splits.cells(padded(embeddings, width)))

    celled = rows.withColumn("cell", cell("embedding")).checkpoint()
    doubles = F.col("embedding").cast("array<double>")
    schema, cells = "cell int, low array<double>, high array<double>, n long", 2**splits.depth
    boxes = celled.select("cell", doubles.alias("low"), doubles.alias("high"), F.lit(1).cast("long").alias("n"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _boxes(batches, cells, width)

    # Merged within each task, then between tasks: one row per cell reaches the Spark driver.
    found = boxes.mapInArrow(merged, schema).repartition("cell").mapInArrow(merged, schema).orderBy("cell").toArrow()
    shards = -(-found["n"].to_numpy() // SHARD_ROWS)
    low, high = (_whole(found[side].combine_chunks(), width) for side in ("low", "high"))
    directory = Directory(low, high, np.cumsum(shards) - shards, shards)
    places = rows.sparkSession.createDataFrame(
        list(zip(found["cell"].to_pylist(), directory.first.tolist(), shards.tolist())), "cell int, first int, shards int")
    shard = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "shards")).cast("int")
    return celled.join(F.broadcast(places), "cell").select("vec_id", "embedding", "length", shard.alias("shard")), directory


class Tree:
    """Leaves of a KD-tree: member places and the box around them."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.leaves, waiting = points, [], [np.arange(len(points))]
        while waiting:
            members = waiting.pop()
            own = points[members]
            width = own.max(axis=0) - own.min(axis=0) if len(members) and own.shape[1] else np.zeros(1)
            if len(members) <= leaf_rows or not width.max():
                self.leaves.append(members)
                continue
            order = np.argsort(own[:, width.argmax()], kind="stable")
            waiting += [members[order[:len(order) // 2]], members[order[len(order) // 2:]]]
        self.low = np.array([points[m].min(axis=0) for m in self.leaves])
        self.high = np.array([points[m].max(axis=0) for m in self.leaves])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that any point in each leaf's box could have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond double precision by Python integers, cut to 64 bits."""
    largest = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * max(points.shape[1], 1)
    if largest < 2**53:
        return (queries @ points.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    products = whole(queries).dot(whole(points).T)
    return np.clip(products, _NONE + 1, -_NONE).astype(np.int64)


def search(tree: Tree, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, bars: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Best k ids and scores per query (missing: lowest score), ties to smaller ids, none below its bar."""
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), _NONE)
    bounds = tree.bounds(queries)
    order = np.argsort(-bounds, axis=1, kind="stable")
    slack = 1e-9 * np.abs(bounds) + 1
    active = np.arange(len(queries))
    for visit in range(len(tree.leaves)):
        leaf = order[active, visit]
        needed = np.maximum(best[active, -1], bars[active])
        active = active[bounds[active, leaf] + slack[active, leaf] >= needed]
        if not len(active):
            break
        leaf = order[active, visit]
        for at in np.unique(leaf):
            asking, members = active[leaf == at], tree.leaves[at]
            scores = inner_products(queries[asking], tree.points[members])
            scores[own[asking][:, None] == ids[members][None, :]] = _NONE
            all_scores = np.hstack([best[asking], scores])
            all_ids = np.hstack([best_ids[asking], np.broadcast_to(ids[members], scores.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(all_scores, top, axis=1)
            best_ids[asking] = np.take_along_axis(all_ids, top, axis=1)
    best[best < bars[:, None]] = _NONE
    return best_ids, best


def _searched(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Top k of every query within each group of points it meets."""

    def find(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        own = asked["query_id"].to_numpy()
        found, scores = search(
            Tree(quantised(rows["embedding"].combine_chunks())), rows["vec_id"].to_numpy(),
            quantised(asked["embedding"].combine_chunks()), own, asked["bar"].to_numpy(), k)
        real = scores > _NONE
        return pa.table({"query_id": np.repeat(own, k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    asked_rows = queries.toDF(*queries.columns)  # columns of its own: both sides come from one table
    return points.groupBy(*_GROUP).cogroup(asked_rows.groupBy(*_GROUP)).applyInArrow(find, _SCHEMA)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query: query_id, rank, vec_id, score.

    Components count as floor(256 x). Ties go to the smaller vec_id; a query
    never finds rows with its own id. Vectors that are NULL or hold NULL or
    non-finite numbers take no part, nor do rows without an id; vectors meet
    only others of their length. A query with fewer than k candidates gets them all.
    """
    checkpoint_root(vectors.sparkSession)
    length = F.size("embedding").alias("length")
    rows = usable(vectors).filter("vec_id IS NOT NULL AND size(embedding) > 0").select("vec_id", "embedding", length)
    asked = usable(queries).filter("vec_id IS NOT NULL AND size(embedding) > 0").select(
        F.col("vec_id").alias("query_id"), "embedding", length).dropDuplicates(["query_id"])
    count, width = rows.agg(F.count("*"), F.max("length")).first()
    parts = -(-asked.count() // QUERY_ROWS)
    if not count or not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed, directory = _placed(rows, width, count)

    @F.arrow_udf("int")
    def home(embeddings: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(directory.home(_whole(embeddings, width), ids.to_numpy()).astype(np.int32))

    @F.arrow_udf("array<int>")
    def others(embeddings: pa.Array, bars: pa.Array, homes: pa.Array) -> pa.Array:
        return pa.array(directory.others(_whole(embeddings, width), bars.to_numpy(), homes.to_numpy()), pa.list_(pa.int32()))

    points = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    part = F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(parts)).cast("int").alias("part")
    asked = asked.select("*", part, home("embedding", "query_id").alias("home"))
    first = _searched(points, asked.withColumns({"shard": F.col("home"), "bar": F.lit(_NONE)}), k).checkpoint()
    bars = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("_bar"))
    barred = asked.join(bars, "query_id", "left").withColumn("bar", F.coalesce("_bar", F.lit(_NONE)))
    rest = barred.select("query_id", "embedding", "length", "part", "bar", F.explode(others("embedding", "bar", "home")).alias("shard"))
    found = first.union(_searched(points, rest, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
