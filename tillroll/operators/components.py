"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links``: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; the component is the
    smallest node reachable. Alternates two steps until nothing changes: every
    larger neighbour of a node is linked to the smallest neighbour (large star),
    then every smaller one is (small star). Rounds grow with the logarithm of
    the longest chain. Minima are taken before rows are exchanged, so a node
    with very many links is no burden. NULL nodes are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    whole = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = whole.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint()
    pairs = nodes.filter("node > component")
    before = None
    while True:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first()
        if state == before:
            break
        before = state
    roots = nodes.select(F.explode(F.array("node", "component")).alias("node")).distinct()
    return roots.join(pairs, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or itself)."""
    both = pairs.select(F.col("node").alias("at"), F.col("component").alias("to")).union(
        pairs.select(F.col("component"), F.col("node")))
    least = both.groupBy("at").agg(F.min("to").alias("least")).select("at", F.least("at", "least").alias("least"))
    return (both.join(least, "at").filter("to > at")
            .select(F.col("to").alias("node"), F.col("least").alias("component")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("component").alias("least"))
    smaller = pairs.join(least, "node").filter("component > least").select(
        F.col("component").alias("node"), F.col("least").alias("component"))
    return least.select("node", F.col("least").alias("component")).union(smaller).distinct()
