"""Near-duplicate vectors by p-stable hashing, confirmed by exact cosines.

Vectors of unit length whose cosine is high lie close together. Several random
projections, shifted and cut into steps, name a bucket of a table; close
vectors share a bucket in at least one of several tables with high probability
(about 0.998 at the threshold with the defaults). Within a bucket all cosines
are computed exactly, in blocks. A pair counts only in the first table where it
meets, so links are counted without listing them. Equal vectors of a label are
one class from the start, so that a vector that fills a third of all rows is
hashed and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.streams import by_key, meeting, whole_groups
from tillroll.operators.components import connected_components
from tillroll.plans.workspace import checkpoint_root

_LIST = ["label", "length", "place", "bucket"]
_BUCKET = [*_LIST, "left", "right"]


@dataclass(frozen=True)
class Closeness:
    """Cosine threshold and hash tables: more projections make smaller buckets, more tables a higher recall."""

    cosine: float = 0.98
    tables: int = 12
    projections: int = 5
    step: float = 1.0
    #: Vectors in one side of a block.
    block: int = 1500


def is_usable() -> Column:
    """Whether ``embedding`` is a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("embedding").isNotNull() & finite


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector of finite numbers."""
    return vectors.filter(is_usable())


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of unit length, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucketed(vectors: DataFrame, close: Closeness) -> DataFrame:
    """Add ``buckets``: the bucket of each table."""

    @F.arrow_udf("array<long>")
    def buckets(embeddings: pa.Array) -> pa.Array:
        out = np.empty((len(embeddings), close.tables), np.int64)
        lengths = embeddings.value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            rng = np.random.default_rng(int(length))
            directions = rng.standard_normal((int(length), close.tables * close.projections))
            steps = _units(embeddings.take(pa.array(rows))) @ directions / close.step
            cells = np.floor(steps + rng.random(directions.shape[1])).astype(np.int64).reshape(len(rows), close.tables, -1)
            marks = np.zeros((len(rows), close.tables), np.int64)
            for place in range(close.projections):
                marks = (marks * 6364136223846793005 + cells[:, :, place]) ^ (marks >> 29)
            out[rows] = marks
        return pa.array(list(out), pa.list_(pa.int64()))

    return vectors.withColumn("buckets", buckets("embedding"))


def _spans(linked: np.ndarray) -> np.ndarray:
    """Smallest member reachable from each member over links."""
    least = np.arange(len(linked))
    while True:
        lower = np.minimum(least, np.where(linked, least[None, :], len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def bucket_links(postings: DataFrame, close: Closeness) -> DataFrame:
    """Per class and bucket with links found there first: node, n_links and ``hub``, a class it is connected to.

    Links count the vectors of the other classes (``n``).
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, _BUCKET):
            for start, end in zip(bounds[:-1], bounds[1:]):
                group = table.slice(start, end - start).combine_chunks()
                nodes, own, sizes = (group[name].to_numpy() for name in ("node", "own", "n"))
                vectors = _units(group["embedding"].combine_chunks())
                linked = vectors @ vectors.T >= close.cosine
                np.fill_diagonal(linked, False)
                if group["left"][0].as_py() != group["right"][0].as_py():
                    linked &= own[:, None] != own[None, :]
                buckets = group["buckets"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
                for earlier in buckets.T[:group["place"][0].as_py()]:
                    linked &= earlier[:, None] != earlier[None, :]
                some = np.flatnonzero(linked.any(axis=1))
                hubs = _spans(linked)[some] if len(some) else some
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[some]), pa.array(linked[some] @ sizes, pa.int64()), pa.array(nodes[hubs])],
                    names=["node", "n_links", "hub"])

    return by_key(postings, _BUCKET).mapInArrow(link, "node long, n_links long, hub long")


def near_vectors(vectors: DataFrame, close: Closeness = Closeness()) -> DataFrame:
    """Link near-duplicate vectors of equal label: vec_id, n_links, component_id and kept per row.

    Rows whose label or vector is NULL, whose vector is empty, zero or holds NULL or
    non-finite numbers link with nothing: 0 links, a component of their own, as do
    rows without a vec_id. Vectors of different lengths never link. Rows that repeat
    a vec_id are vectors of their own, each with its links.
    """
    checkpoint_root(vectors.sparkSession)
    fit = F.coalesce(is_usable() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", fit.alias("fit"))
    marks = [F.xxhash64("embedding").alias("mark_a"), F.xxhash64(F.lit(1), "embedding").alias("mark_b")]
    some, keys = rows.filter("fit").select("vec_id", "label", "embedding", *marks), ["label", "mark_a", "mark_b"]
    classes = some.groupBy(*keys).agg(F.min("vec_id").alias("least"), F.count("*").alias("n"), F.first("embedding").alias("embedding"))
    placed = bucketed(classes.withColumn("length", F.size("embedding").cast("long")), close).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    # Only ids travel until it is known which classes share a bucket.
    lists = placed.select("node", "label", "length", F.posexplode("buckets").alias("place", "bucket"))
    met = meeting(lists, _LIST, "node", F.lit(1), close.block)
    found = bucket_links(met.join(placed.select("node", "n", "embedding", "buckets"), "node"), close).checkpoint()
    counts = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    groups = connected_components(found.select("node", "hub")).join(placed.select("node", "least"), "node")
    ids = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(ids, "component").select("node", "component_id").join(counts, "node")
    result = placed.join(named, "node", "left").select(
        *keys, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    linked = some.drop("embedding").join(result, keys).select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT fit").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
