"""Mixing, sharding, fixity and vector operators on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import fixity, mixing, nearest, sharding, vectors

SCHEMA = "doc_id long, text string, source string, size string, number int"


def documents(spark):
    rows = [(n, "w " * (n % 7 * 40), ["a", "b", None, "ä", "Z"][n % 5], "x", 1) for n in range(300)]
    return spark.createDataFrame(rows + [(300, None, "a", "x", 1), (301, "w " * 5000, "c", "x", 1), (3, "w " * 120, "ä", "x", 1)], SCHEMA)


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight, target, left = {s: 1 + n % 3 for n, s in enumerate(names)}, {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in target]
        share = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if share * weight[s] > 3 * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)


def test_mixture_meets_its_targets(spark):
    docs = documents(spark)
    sizes = defaultdict(int)
    for row in docs.collect():
        sizes[row.source] += len((row.text or "").split())
    target = expected_targets(sizes)
    placed = mixing.mix_report(docs)
    rows = placed.collect()
    assert len(rows) == 303
    assert all(0 <= row.taken <= 3 * row["size"] for row in rows)
    by_source = {row.source_size: row.target for row in rows}
    assert all(math.isclose(by_source[sizes[s]], target[s], rel_tol=1e-9) for s in sizes)
    taken = defaultdict(int)
    for row in rows:
        taken[row.source_size] += row.taken
    assert all(abs(taken[sizes[s]] - target[s]) <= 1 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix_report(docs.repartition(5)).collect())
    assert mixing.mix_report(docs.limit(0)).count() == 0
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_hypergeometric_quantiles(spark):
    total, marked, draws = 50, 20, 12
    chances = [n / 40 + 0.01 for n in range(39)]
    column = sharding.hypergeometric(F.lit(total), F.lit(marked), F.lit(draws), F.col("u"))
    for u, got in spark.createDataFrame([(u,) for u in chances], "u double").select("u", column).collect():
        masses = np.cumsum([math.comb(marked, k) * math.comb(total - marked, draws - k) / math.comb(total, draws) for k in range(draws + 1)])
        assert got == int(np.argmax(masses >= u))


def test_shards_are_exact_and_gapless(spark):
    docs = documents(spark)
    rows = sharding.shard_report(docs).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [37, *[38] * 7]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    texts = {row.doc_id: (row.text or "").encode() for row in docs.collect()}
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id]) and row["size"] == len(texts[row.doc_id]) + 1 for row in rows)
    assert sorted(rows) == sorted(sharding.shard_report(docs.repartition(3)).collect())
    assert sharding.shard_report(docs.limit(0)).count() == 0


def test_fixity_audit_finds_the_damaged_records(spark):
    pages = spark.createDataFrame([(n, f"http://x/{n}", "<p>" + "t" * n * 30, 0) for n in range(200)] + [(500, None, None, 0), (7, "http://x/7", "<p>" + "t" * 210, 0)],
                                  "page_id long, url string, html string, offset int")
    archive = fixity.archive_pages(pages).checkpoint()
    assert archive.count() == 202
    assert fixity.audit(archive, archive).count() == 0
    # Deliberately corrupted copy, made up for this test.
    copy = archive.filter("page_id <> 11").withColumn("record", F.when(F.col("page_id") == 500, F.lit(b"?")).otherwise(F.col("record")))
    assert sorted((r.page_id, r.status) for r in fixity.audit(archive, copy).collect()) == [(11, "missing"), (500, "changed")]
    assert [(r.page_id, r.status) for r in fixity.audit(copy, archive).filter("page_id = 11").collect()] == [(11, "extra")]


def embeddings(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    rows = [(n, (centres[n % 30] * (1 + n % 3) + 0.05 * rng.standard_normal(16)).tolist(), n % 30 % 4) for n in range(400)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, rows[0][1], None), (1004, [None] + [1.0] * 15, 1),
           (1005, [1.0, 2.0], 1), (1006, rows[0][1], 0), (1007, [], 1)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_near_vectors_equal_all_cosines(spark):
    table = embeddings(spark)
    good = [r for r in table.collect() if r.embedding and r.label is not None and len(r.embedding) == 16 and r.vec_id not in (1001, 1002, 1004)]
    units = np.array([r.embedding for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r.label for r in good])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    exact = dict(zip([r.vec_id for r in good], linked.sum(axis=1)))
    for close in (vectors.Closeness(), vectors.Closeness(block=5)):
        found = {row.vec_id: row for row in vectors.near_vectors(table, close).collect()}
        assert len(found) == 408
        assert all(row.n_links <= exact.get(n, 0) for n, row in found.items())
        assert sum(row.n_links for row in found.values()) >= 0.95 * sum(exact.values()) > 0
        assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_equal_vectors_are_one_class(spark):
    """Thousands of copies of one vector, two near ones and the same vector under other labels."""
    base, near = [1.0, 2.0, -1.0, 0.5], [1.0, 2.01, -1.0, 0.5]
    rows = [(n, base, 1) for n in range(10, 4010)] + [(5, near, 1), (6, near, 1), (7, [-1.0, 0.0, 3.0, 1.0], 1), (8, base, 2), (9, base, 3), (4, base, 3)]
    found = {row.vec_id: tuple(row[1:]) for row in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), vectors.Closeness(block=100)).collect()}
    assert len(found) == len(rows)
    assert all(found[n] == (4001, 5, n == 5) for n in [5, 6, *range(10, 4010)])
    assert (found[7], found[8], found[9], found[4]) == ((0, 7, True), (0, 8, True), (1, 4, False), (1, 4, True))


def test_components_equal_brute_force(spark):
    """Chains of vectors, each close to the next."""
    rng = np.random.default_rng(12)
    steps = np.cumsum(0.03 * rng.standard_normal((200, 8)), axis=0) + rng.standard_normal((4, 8))[np.arange(200) // 50]
    ids = rng.permutation(200).tolist()
    units = steps / np.linalg.norm(steps, axis=1, keepdims=True)
    linked, least = units @ units.T >= 0.98, dict(enumerate(ids))
    for _ in ids:
        least = {n: min(least[m] for m in np.flatnonzero(linked[n])) for n in least}
    table = spark.createDataFrame([(ids[n], steps[n].tolist(), 1) for n in range(200)], "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: (row.n_links, row.component_id) for row in vectors.near_vectors(table, vectors.Closeness(tables=40)).collect()}
    assert found == {ids[n]: (int(linked[n].sum()) - 1, least[n]) for n in range(200)}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_top_matches_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    table = embeddings(spark)
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding)).astype(int) for r in table.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    found = defaultdict(list)
    for row in nearest.top_matches(table, table.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    for query in (n for n in rows if n % 10 == 0):
        scores = sorted((-int(rows[query] @ v), n) for n, v in rows.items() if n != query and len(v) == len(rows[query]))
        assert found[query] == [(n, -s) for s, n in scores[:5]]


def test_queries_skip_cells_out_of_reach(spark, monkeypatch):
    """Vectors in tight bunches, one of them of equal vectors only: a query skips most shards and misses nothing."""
    monkeypatch.setattr(nearest, "SHARD_ROWS", 50)
    rng = np.random.default_rng(5)
    bunches = np.repeat(np.eye(8), 100, axis=0) + 0.01 * rng.standard_normal((800, 8))
    bunches[:100] = bunches[0]
    table = spark.createDataFrame(list(enumerate(bunches.tolist())), "vec_id long, embedding array<double>").withColumn("length", F.lit(8))
    placed, directory = nearest._placed(table, 8, 800)
    assert placed.count() == 800 and placed.groupBy("shard").count().agg(F.max("count")).first()[0] <= 100
    whole = np.floor(256 * bunches)
    visits = directory.others(whole, np.sort(whole @ whole.T, axis=1)[:, -6], np.full(800, -1))
    assert np.mean([len(shards) for shards in visits]) < directory.shards.sum() / 2
    found = defaultdict(list)
    for row in nearest.top_matches(table, table.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    for query in range(0, 800, 10):
        scores = sorted((-int(whole[query] @ v), n) for n, v in enumerate(whole) if n != query)
        assert found[query] == [(n, -s) for s, n in scores[:5]]
    assert nearest.top_matches(table.limit(0), table).count() == nearest.top_matches(table, table.limit(0)).count() == 0
