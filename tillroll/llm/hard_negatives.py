"""Hard negatives for training embedding models, found through an inverted multi-index.

Each half of the dimensions has a small codebook; a vector's nearest codeword in
either half names its cell. No vector of a cell can score more with an anchor
than the two codewords do, plus the anchor's half lengths times the radii around
them. Shards of neighbouring cells are searched in tasks: a heap walks the cells
in the order of that bound, best first, and the search ends once the next bound
can no longer change any of the wanted results. Anchors travel only to shards
with a cell that could still matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.nearest import inner_products
from tillroll.llm.order import random_place
from tillroll.llm.vectors import usable
from tillroll.plans.workspace import checkpoint_root

#: Vectors in a shard and anchors that search it together; they bound the memory of a task.
SHARD_ROWS, ANCHOR_ROWS = 32_768, 16_384
#: Vectors that the codebooks are fitted on, and from which anchors get their first bar.
SAMPLE_ROWS = 8192
#: Codewords of a half: enough for cells of about CELL_ROWS vectors, up to MOST_WORDS.
CELL_ROWS, MOST_WORDS = 256, 32
#: Vectors scored at a time while cells are visited.
_STEP = 1024
_NONE = np.iinfo(np.int64).min + 1
_SHARD = ["shard", "part"]


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, how many negatives each of them, and their scores in percent of the positive's."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100


def whole_vectors(column: pa.Array, width: int) -> np.ndarray:
    """floor(256 x) of every component as whole doubles; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.arange(width)[None, :] < lengths[:, None]] = np.floor(256 * values)
    return rows


def _codebook(points: np.ndarray, words: int) -> np.ndarray:
    """Centres of a few rounds of k-means from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, words).astype(int)]
    for _ in range(8):
        own = _nearest_words(points, centres)
        centres = np.array([points[own == n].mean(axis=0) if (own == n).any() else centres[n] for n in range(words)])
    return centres


def _nearest_words(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks over the halves of ``width`` dimensions."""

    width: int
    books: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int) -> MultiIndex:
        half = (sample.shape[1] + 1) // 2
        words = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, min(MOST_WORDS, len(sample))))
        return cls(sample.shape[1], (_codebook(sample[:, :half], words), _codebook(sample[:, half:], words)))

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.books[0].shape[1]
        return points[:, :cut], points[:, cut:]

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codewords (n x 2) of vectors and their distances to them."""
        words, distances = [], []
        for half, book in zip(self.halves(points), self.books):
            own = _nearest_words(half, book)
            words.append(own)
            distances.append(np.linalg.norm(half - book[own], axis=1))
        return np.stack(words, axis=1), np.stack(distances, axis=1)

    def half_bounds(self, queries: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Per half, the most that a vector of each codeword could add to a score; -inf for codewords without vectors."""
        bounds = []
        for half, book, radius in zip(self.halves(queries), self.books, radii):
            reach = np.linalg.norm(half, axis=1)[:, None] * np.maximum(radius, 0)[None, :]
            bound = half @ book.T + reach
            bounds.append(np.where(radius >= 0, bound + 1e-9 * np.abs(bound) + 0.5, -np.inf))
        return bounds


def visits(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codewords with the sum of their bounds, highest first, by a heap over both sorted halves."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[rows[0]] + second[columns[0]]), 0, 0)]
    while heap:
        bound, row, column = heappop(heap)
        yield -bound, rows[row], columns[column]
        # Each pair has one predecessor, so it enters the heap once.
        if column + 1 < len(columns):
            heappush(heap, (-(first[rows[row]] + second[columns[column + 1]]), row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heappush(heap, (-(first[rows[row + 1]] + second[columns[0]]), row + 1, 0))


class _Best:
    """The k highest scores within a window, ties to smaller ids."""

    def __init__(self, k: int, low: int = _NONE, high: int = -_NONE):
        self.k, self.low, self.high = k, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.needed) & (scores <= self.high)
        if inside.any():
            ids, scores = np.r_[self.ids, ids[inside]], np.r_[self.scores, scores[inside]]
            top = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[top], scores[top]

    @property
    def needed(self) -> int:
        """The lowest score that could still enter."""
        return max(self.low, int(self.scores[-1])) if len(self.scores) == self.k else self.low


class Shard:
    """Vectors of some cells, sorted by cell, with the radii around their codewords."""

    def __init__(self, index: MultiIndex, rows: pa.Table):
        points = whole_vectors(rows["embedding"], index.width)
        words, distances = index.cells(points)
        count = len(index.books[0])
        cells = words[:, 0] * count + words[:, 1]
        order = np.argsort(cells, kind="stable")
        self.index, self.points = index, points[order]
        self.ids, self.labels = (rows[name].to_numpy()[order] for name in ("vec_id", "label"))
        self.starts = np.searchsorted(cells[order], np.arange(count * count + 1))
        self.radii = np.full((2, count), -1.0)
        for half in (0, 1):
            np.maximum.at(self.radii[half], words[:, half], distances[:, half])

    def search(self, query: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, best: list[_Best]) -> None:
        """Offer the wanted rows to every window of ``best``, until no cell left could change one of them."""
        waiting, held, count = [], 0, len(bounds[0])
        for bound, first, second in visits(*bounds):
            if bound < min(window.needed for window in best):
                break
            cell = first * count + second
            if self.starts[cell] < self.starts[cell + 1]:
                waiting.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                held += len(waiting[-1])
            if held >= _STEP:
                self._offer(query, np.concatenate(waiting), wanted, best)
                waiting, held = [], 0
        if waiting:
            self._offer(query, np.concatenate(waiting), wanted, best)

    def _offer(self, query: np.ndarray, places: np.ndarray, wanted: np.ndarray, best: list[_Best]) -> None:
        places = places[wanted[places]]
        scores = inner_products(query[None, :], self.points[places])[0]
        for window in best:
            window.add(self.ids[places], scores)


def _fitted(rows: DataFrame) -> tuple[MultiIndex, pa.Table]:
    """The index and the sample it was fitted on: at most SAMPLE_ROWS rows, the same in every run."""
    count, width = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = rows.orderBy(random_place("vec_id", seed=41), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "label", "embedding").toArrow()
    return MultiIndex.fit(whole_vectors(sample["embedding"], width), count), sample


@dataclass(frozen=True)
class Directory:
    """Where the cells lie: for each its first and last shard (-1: empty), and radii around the codewords."""

    first: np.ndarray
    last: np.ndarray
    radii: np.ndarray

    def shards(self, index: MultiIndex, queries: np.ndarray, bars: np.ndarray) -> list[np.ndarray]:
        """For each query the shards with a cell whose bound reaches its bar."""
        first, second = index.half_bounds(queries, self.radii)
        found = []
        for row in range(len(queries)):
            cells = np.flatnonzero(((first[row][:, None] + second[row][None, :]).ravel() >= bars[row]) & (self.first >= 0))
            found.append(np.unique(np.concatenate([np.arange(self.first[c], self.last[c] + 1) for c in cells] or [np.empty(0, int)])))
        return found


def _placed(rows: DataFrame, index: MultiIndex) -> tuple[DataFrame, Directory]:
    """Rows with their shard. Cells fill shards in order; one too large for a shard is spread over several."""
    words = len(index.books[0])

    @F.arrow_udf("struct<cell int, first double, second double>")
    def cell(embeddings: pa.Array) -> pa.Array:
        own, distances = index.cells(whole_vectors(embeddings, index.width))
        return pa.StructArray.from_arrays(
            [pa.array((own[:, 0] * words + own[:, 1]).astype(np.int32)), pa.array(distances[:, 0]), pa.array(distances[:, 1])],
            names=["cell", "first", "second"])

    celled = rows.withColumn("_cell", cell("embedding")).select("vec_id", "label", "embedding", "_cell.*").checkpoint()
    sizes = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("first").alias("first"), F.max("second").alias("second"))
    counts, radii, start = np.zeros(words * words, np.int64), np.full((2, words), -1.0), 0
    for row in sizes.collect():  # one row per cell, MOST_WORDS squared at most
        counts[row.cell] = row.n
        for half, (word, radius) in enumerate(zip(divmod(row.cell, words), (row.first, row.second))):
            radii[half, word] = max(radii[half, word], radius)
    ends = np.cumsum(counts)
    starts = ends - counts
    directory = Directory(np.where(counts > 0, starts // SHARD_ROWS, -1), (ends - 1) // SHARD_ROWS, radii)
    places = rows.sparkSession.createDataFrame(
        [(cell, int(starts[cell]), int(counts[cell])) for cell in np.flatnonzero(counts).tolist()], "cell int, start long, n long")
    shard = F.floor((F.col("start") + F.pmod(F.xxhash64("vec_id"), "n")) / SHARD_ROWS).cast("int")
    return celled.join(F.broadcast(places), "cell").select("vec_id", "label", "embedding", shard.alias("shard")), directory


def _first_bars(index: MultiIndex, sample: pa.Table, k: int):
    """A score that each anchor's k-th positive reaches at least, from the sample alone."""
    points, ids, labels = whole_vectors(sample["embedding"], index.width), sample["vec_id"].to_numpy(), sample["label"].to_numpy()

    def bars(queries: np.ndarray, own: np.ndarray, own_labels: np.ndarray) -> np.ndarray:
        found = np.full(len(queries), _NONE)
        for row, query in enumerate(queries):
            scores = inner_products(query[None, :], points[(labels == own_labels[row]) & (ids != own[row])])[0]
            if len(scores) >= k:
                found[row] = np.partition(scores, len(scores) - k)[len(scores) - k]
        return found

    return bars


def _searched(points: DataFrame, anchors: DataFrame, parts: int, find, schema: str) -> DataFrame:
    """Run ``find`` for every shard and the anchors that visit it."""
    spread = points.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = anchors.toDF(*anchors.columns)  # columns of its own: both sides come from one table
    return spread.groupBy(*_SHARD).cogroup(asked.groupBy(*_SHARD)).applyInArrow(find, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """Hard negatives of every anchor and positive.

    A score is the inner product of two vectors whose components count as
    floor(256 x). An anchor's positives are its best-scoring other rows of the
    same label; the negatives of a positive are the best rows of other labels
    whose score lies between ``least_percent`` and ``most_percent`` of the
    positive's. Ties go to the smaller vec_id. Both inputs have vec_id,
    embedding and label; rows with a NULL in them, or with NULL or non-finite
    components, take no part. Shorter vectors count as if they ended in zeros.
    An anchor that is listed twice counts once. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.
    """
    checkpoint_root(vectors.sparkSession)
    known = "vec_id IS NOT NULL AND label IS NOT NULL"
    rows = usable(vectors).filter(known).select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    asked = usable(anchors).filter(known).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").cast("long").alias("label"), "embedding").dropDuplicates(["anchor_id"])
    parts = -(-asked.count() // ANCHOR_ROWS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not parts or rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    index, sample = _fitted(rows)
    points, directory = _placed(rows, index)
    bars = _first_bars(index, sample, mining.positives)
    part = F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part")

    @F.arrow_udf("array<int>")
    def positive_shards(embeddings: pa.Array, ids: pa.Array, labels: pa.Array) -> pa.Array:
        queries = whole_vectors(embeddings, index.width)
        own = bars(queries, ids.to_numpy(), labels.to_numpy())
        return pa.array(directory.shards(index, queries, own), pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def negative_shards(embeddings: pa.Array, least: pa.Array) -> pa.Array:
        return pa.array(directory.shards(index, whole_vectors(embeddings, index.width), least.to_numpy()), pa.list_(pa.int32()))

    def positives(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asking.num_rows:
            shard, queries = Shard(index, rows), whole_vectors(asking["embedding"], index.width)
            bounds = index.half_bounds(queries, shard.radii)
            for n, (anchor, label) in enumerate(zip(asking["anchor_id"].to_pylist(), asking["label"].to_pylist())):
                best = _Best(mining.positives)
                shard.search(queries[n], (bounds[0][n], bounds[1][n]), (shard.labels == label) & (shard.ids != anchor), [best])
                found += [(anchor, *pair) for pair in zip(best.ids.tolist(), best.scores.tolist())]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def negatives(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asking.num_rows:
            shard, queries = Shard(index, rows), whole_vectors(asking["embedding"], index.width)
            bounds = index.half_bounds(queries, shard.radii)
            for n, (anchor, label, pairs) in enumerate(zip(*[asking[name].to_pylist() for name in ("anchor_id", "label", "positives")])):
                best = [_Best(mining.negatives, *_window(pair["positive_score"], mining)) for pair in pairs]
                shard.search(queries[n], (bounds[0][n], bounds[1][n]), shard.labels != label, best)
                found += [(anchor, pair["positive_id"], pair["positive_score"], *negative)
                          for pair, window in zip(pairs, best) for negative in zip(window.ids.tolist(), window.scores.tolist())]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    visiting = asked.select("*", part, F.explode(positive_shards("embedding", "anchor_id", "label")).alias("shard"))
    partial = _searched(points, visiting, parts, positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = partial.withColumn("_place", place).filter(F.col("_place") <= mining.positives)
    # Where the window's ends are in the wrong order (a negative score), a positive has no negatives.
    held = chosen.filter("positive_score >= 0").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"), F.min("positive_score").alias("_least"))
    least = F.floor(F.col("_least") * (mining.least_percent / 100)).cast("long")
    mined = asked.join(held.checkpoint(), "anchor_id").select(
        "anchor_id", "label", "embedding", "positives", part, F.explode(negative_shards("embedding", least)).alias("shard"))
    all_found = _searched(points, mined, parts, negatives,
                          "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return all_found.withColumn("rank", rank).filter(F.col("rank") <= mining.negatives).select(*[part.split()[0] for part in schema.split(", ")])


def _window(positive: int, mining: Mining) -> tuple[int, int]:
    """Lowest and highest score of a negative, in whole numbers."""
    return -(-positive * mining.least_percent // 100), positive * mining.most_percent // 100


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
