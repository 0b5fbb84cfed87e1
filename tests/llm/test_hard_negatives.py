"""Hard negatives against a full search, over one shard and over many, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import hard_negatives
from tillroll.llm.hard_negatives import visits

SCHEMA = "vec_id long, embedding array<double>, label int, shard string"


def expected(rows, anchors):
    found = set()
    for anchor in anchors:
        own, label = rows[anchor]
        scores = {n: int(own @ vector) for n, (vector, _) in rows.items() if n != anchor}
        best = sorted((-s, n) for n, s in scores.items() if rows[n][1] == label)[:5]
        for positive, score in ((n, -s) for s, n in best):
            fits = sorted((-s, n) for n, s in scores.items() if rows[n][1] != label and 80 * score <= 100 * s <= 100 * score)
            found |= {(anchor, positive, rank, n, score, -s) for rank, (s, n) in enumerate(fits[:5], 1)}
    return found


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 10))
    rows = [(n, (centres[n % 12] + 0.4 * rng.standard_normal(10)).tolist(), n % 12 % 5, "x") for n in range(900)]
    rows += [(2000 + n, rows[0][1], n % 3, "x") for n in range(300)]  # one very common vector
    rows += [(3000, None, 1, "x"), (3001, [float("nan")] * 10, 1, "x"), (3002, [None] * 10, 1, "x"), (3003, rows[0][1], None, "x"),
             (None, rows[0][1], 1, "x"), (3010, [0.0] * 10, 1, "x"), (3020, [1.0, 2.0, 3.0], 1, "x"), (3030, [], 2, "x"), (3040, rows[5][1], 77, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("sizes", [(32_768, 16_384, 256), (150, 40, 20)])
def test_negatives_equal_a_full_search(table, monkeypatch, sizes):
    for name, size in zip(("SHARD_ROWS", "ANCHOR_ROWS", "CELL_ROWS"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    rows = {}
    for row in table.collect():
        if row.vec_id is not None and row.label is not None and row.embedding is not None and None not in row.embedding and np.isfinite(row.embedding).all():
            vector = np.zeros(10, int)
            vector[:len(row.embedding)] = np.floor(256 * np.array(row.embedding, float))
            rows[row.vec_id] = (vector, row.label)
    anchors = table.filter("vec_id % 10 = 0 OR vec_id >= 3000")
    found = [tuple(row) for row in hard_negatives.hard_negatives(table, anchors.union(anchors)).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == expected(rows, [n for n in rows if n % 10 == 0 or n >= 3000])


def test_empty_inputs(table):
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_visits_descend_and_are_complete():
    rng = np.random.default_rng(2)
    first, second = rng.random(7), rng.random(5)
    walked = list(visits(first, second))
    assert sorted((a, b) for _, a, b in walked) == [(a, b) for a in range(7) for b in range(5)]
    assert [bound for bound, _, _ in walked] == sorted((bound for bound, _, _ in walked), reverse=True)
