"""Lists of rows that share a key, brought together in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meeting(rows: DataFrame, keys: list[str], row_id: str, weight: Column, block: int) -> DataFrame:
    """Rows whose ``keys`` occur more than once, dealt so that every two of a list meet.

    A list heavier than ``block`` is cut into blocks by a hash of ``row_id``;
    every two blocks form a group of their own (``left`` and ``right``), and
    ``own`` is the row's block. So no task holds a whole long list.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_members"), F.sum(weight).alias("_weight"))
    shared = sizes.filter("_members > 1").select(*keys, F.ceil(F.col("_weight") / block).cast("int").alias("_blocks"))
    return (
        rows.join(shared, keys)
        .withColumn("own", F.pmod(F.xxhash64(row_id), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumns({"left": F.least("own", "_other"), "right": F.greatest("own", "_other")})
        .drop("_blocks", "_other")
    )


def by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows partitioned and sorted by ``keys``, as ``whole_groups`` needs them."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def key_changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Places where a new group begins, the first row included."""
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table[key].to_numpy()
        new |= values[1:] != values[:-1]
    return np.r_[0, np.flatnonzero(new) + 1] if table.num_rows else np.empty(0, np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only complete groups, each with its groups' bounds.

    Rows must be partitioned and sorted by ``keys`` (integers without NULLs).
    At most one batch and the group it ends in are held at a time.
    """
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = key_changes(pa.Table.from_batches([batch]), keys)[-1]
        continues = open_rows and all(open_rows[-1][k][-1].as_py() == batch[k][0].as_py() for k in keys)
        if last == 0 and (continues or not open_rows):
            open_rows.append(batch)
            continue
        yield _bounded(open_rows + [batch.slice(0, last)], keys)
        open_rows = [batch.slice(last)]
    if open_rows:
        yield _bounded(open_rows, keys)


def _bounded(parts: list[pa.RecordBatch], keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([p for p in parts if p.num_rows]).combine_chunks()
    return table, np.r_[key_changes(table, keys), table.num_rows]
