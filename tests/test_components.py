"""Connected components of links."""

from __future__ import annotations

import random

from tillroll.operators.components import connected_components


def test_long_chain_and_loose_pairs(spark):
    places = list(range(200))
    random.Random(3).shuffle(places)
    links = [(places[i], places[i + 1]) for i in range(199)] + [(500, 400), (400, 400), (600, 600), (None, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{n: 0 for n in range(200)}, 400: 400, 500: 400, 600: 600}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
