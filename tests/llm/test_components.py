"""Connected components against a plain search."""

from __future__ import annotations

import random

from clinspark.llm.components import connected_components


def test_components_equal_a_plain_search(spark):
    draw = random.Random(3)
    star = [(7, 1000 + i) for i in range(3000)]
    chain = [(5000 + i, 5001 + i) for i in range(40)]
    pairs = [(draw.randint(6000, 6400), draw.randint(6000, 6400)) for _ in range(150)]
    edges = star + chain + pairs + [(b, a) for a, b in pairs[:20]] + [(-5, -9), (3999, 5000)]
    root = {n: n for edge in edges for n in edge}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    table = spark.createDataFrame(edges, "node bigint, other bigint")
    found = [tuple(r) for r in connected_components(table).collect()]
    assert sorted(found) == sorted((n, find(n)) for n in root if find(n) != n)
    assert connected_components(table.where("false")).isEmpty()
