"""Near-duplicate documents by MinHash signatures in an inverted index.

Documents with equal shingle sets form one class first. Each class is posted
under its (coordinate, value) pairs. Two similar classes agree in at least
``matches`` of the coordinates, so they meet in one of the first
``coordinates - matches + 1`` lists (the prefix); there their agreements are
counted over the whole signature, skipping members whose values leave them no
partner. Only members with a partner carry their full shingle sets into the
lists, where every candidate pair is confirmed exactly. A list returns links
that span its groups, never all pairs, and connected components do the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.streams import by_key, meeting, whole_groups
from tillroll.llm.words import SPACED, shingle_set, text_bytes, word_hashes
from tillroll.operators.components import connected_components
from tillroll.plans.workspace import checkpoint_root

_LIST = ["place", "value", "left", "right"]


@dataclass(frozen=True)
class Similarity:
    """What counts as a near copy: ``percent`` Jaccard similarity of word shingles.

    ``matches`` follows from the rest: the largest threshold that a pair of
    exactly that similarity misses with a probability of at most ``miss``.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 16
    miss: float = 1e-5
    #: Shingles (and a fixed charge per document) that one side of a block may hold.
    block: int = 4_000_000

    @property
    def matches(self) -> int:
        share, missed = self.percent / 100, 0.0
        for agreeing in range(self.coordinates + 1):
            missed += comb(self.coordinates, agreeing) * share**agreeing * (1 - share) ** (self.coordinates - agreeing)
            if missed > self.miss:
                return max(agreeing, 1)
        return self.coordinates

    @property
    def prefix(self) -> int:
        return self.coordinates - self.matches + 1


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set, as 32-bit integers."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[None, start:start + 4096] * factors[:, None]
        least = np.minimum(least, (values ^ (values >> np.uint64(29))).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _fingerprint(shingles: np.ndarray) -> int:
    """An order-free 64-bit fingerprint of a set."""
    return int((shingles ^ (shingles >> np.uint64(33))).sum(dtype=np.uint64).view(np.int64))


def sketches(docs: DataFrame, near: Similarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles, two set fingerprints and the signature (NULL without words)."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    factors = np.random.default_rng(97).integers(1, 1 << 63, near.coordinates, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, signatures = [], [], [], []
            for data in text_bytes(batch["text"]):
                shingles = shingle_set(word_hashes(data, SPACED), near.width)
                sizes.append(len(shingles))
                some = len(shingles) > 0
                first.append(_fingerprint(shingles) if some else None)
                second.append(_fingerprint(shingles * factors[0]) if some else None)
                signatures.append(_signature(shingles, factors) if some else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(sketch, schema)


def _postings(classes: DataFrame, near: Similarity) -> DataFrame:
    """Every class under each prefix coordinate whose value another class shares."""
    values = F.posexplode(F.slice("signature", 1, near.prefix)).alias("place", "value")
    lists = classes.select("doc_id", "n_shingles", "signature", values)
    return meeting(lists, ["place", "value"], "doc_id", F.col("n_shingles") + 1000, near.block)


def _candidates(signatures: np.ndarray, sizes: np.ndarray, place: int, at: int, near: Similarity) -> np.ndarray:
    """Later members that agree with member ``at`` often enough and first meet it in this list."""
    same = signatures[at + 1:] == signatures[at]
    fits = same.sum(axis=1) >= near.matches
    if place:
        fits &= ~same[:, :place].any(axis=1)
    small, large = np.minimum(sizes[at + 1:], sizes[at]), np.maximum(sizes[at + 1:], sizes[at])
    return np.flatnonzero(fits & (100 * small >= near.percent * large)) + at + 1


def _hopeful(signatures: np.ndarray, near: Similarity) -> np.ndarray:
    """Members that could still agree with another one in ``matches`` coordinates."""
    left = np.arange(len(signatures))
    while len(left) > 1:
        shared = np.zeros(len(left), np.int64)
        for values in signatures[left].T:
            _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
            shared += counts[which] > 1
        keep = shared >= near.matches
        if keep.all():
            return left
        left = left[keep]
    return left[:0]


def _members(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy()


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def partners(postings: DataFrame, near: Similarity) -> DataFrame:
    """The postings whose signature agrees with another one's of the same list."""
    names = ["doc_id", *_LIST]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, _LIST):
            found = np.zeros(table.num_rows, bool)
            signatures, sizes = _matrix(table, near.coordinates), _members(table, "n_shingles")
            places = _members(table, "place")
            for start, end in zip(bounds[:-1], bounds[1:]):
                members = start + _hopeful(signatures[start:end], near)
                own, lengths = signatures[members], sizes[members]
                for at in range(len(members) - 1):
                    later = _candidates(own, lengths, int(places[start]), at, near)
                    found[members[later]] = True
                    found[members[at]] |= len(later) > 0
            yield from table.select(names).filter(pa.array(found)).to_batches()

    return by_key(postings, _LIST).mapInArrow(count, "doc_id long, place int, value int, left int, right int")


class _Overlaps:
    """Exact similarity of one list's members, whose shingle sets lie end to end."""

    def __init__(self, shingles: pa.ListArray, near: Similarity):
        self.bounds = np.r_[0, np.cumsum(shingles.value_lengths().to_numpy())]
        distinct, self.codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        self.marked = np.zeros(len(distinct), bool)
        self.percent = near.percent

    def linked(self, at: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` reach the threshold with member ``at``."""
        own = self.codes[self.bounds[at]:self.bounds[at + 1]]
        self.marked[own] = True
        common = np.array([np.count_nonzero(self.marked[self.codes[self.bounds[o]:self.bounds[o + 1]]]) for o in others])
        self.marked[own] = False
        union = len(own) + self.bounds[others + 1] - self.bounds[others] - common
        return others[100 * common >= self.percent * union]


def links(postings: DataFrame, near: Similarity) -> DataFrame:
    """Confirmed links (doc_a, doc_b) that span the similar members of every list.

    ``postings`` carry ``shingles``, the full sets. Members already in one
    group need no further comparison, because only groups are asked for.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, _LIST):
            found: list[tuple[int, int]] = []
            signatures, ids = _matrix(table, near.coordinates), _members(table, "doc_id")
            places = _members(table, "place")
            sets = table["shingles"].combine_chunks()
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                own = sets.slice(start, end - start)
                overlaps, groups = _Overlaps(own, near), np.arange(end - start)
                lengths = own.value_lengths().to_numpy()
                for at in range(end - start - 1):
                    later = _candidates(signatures[start:end], lengths, int(places[start]), at, near)
                    later = later[groups[later] != groups[at]]
                    near_copies = overlaps.linked(at, later) if len(later) else later
                    if len(near_copies):
                        found += [(ids[start + at], ids[start + other]) for other in near_copies]
                        groups[np.isin(groups, groups[near_copies])] = groups[at]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["doc_a", "doc_b"])

    return by_key(postings, _LIST).mapInArrow(confirm, "doc_a long, doc_b long")


def _with_shingles(docs: DataFrame, near: Similarity) -> DataFrame:
    """doc_id, set_a and the sorted distinct shingle hashes of each document."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_hashes(data, SPACED), near.width) for data in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([_fingerprint(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "set_a", "shingles"])

    return docs.mapInArrow(shingles, "doc_id long, set_a long, shingles array<long>")


def near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """Group near copies: doc_id, n_shingles, component_id and kept per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, ``kept`` marks
    its document. Documents without words, or with a NULL text, have 0 shingles
    and stand alone; texts with fewer words than a shingle count as one shingle.
    Rows without a doc_id stand alone too: component NULL, kept. Rows that
    repeat a doc_id share its groups.
    """
    checkpoint_root(docs.sparkSession)
    rows = sketches(docs, near).checkpoint()
    worded = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    classes = classes.checkpoint()
    postings = _postings(classes, near)
    matched = partners(postings, near).checkpoint()
    wanted = matched.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates()
    sets = _with_shingles(texts, near).join(classes.select("doc_id", "set_a", "signature"), ["doc_id", "set_a"])
    grouped = connected_components(links(matched.join(sets, "doc_id"), near))
    named = classes.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    joined = worded.join(named, ["set_a", "set_b", "n_shingles"]).select("doc_id", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
