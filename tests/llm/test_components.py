"""Connected components against a plain walk over the links."""

import random

from barlake.llm.components import components


def test_components_of_hubs_and_chains(spark):
    draw = random.Random(3)
    links = [(500, n) for n in range(501, 900)] + [(n, n + 1) for n in range(100, 160)]
    links += [(draw.randint(1000, 1400), draw.randint(1000, 1400)) for _ in range(250)] + [(7, 7), (None, 3), (160, 500)]
    root = {}

    def top(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in links:
        if a is not None:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    want = {node: top(node) for node in root if top(node) != node}
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(found) == len(want) and {r["node"]: r["root"] for r in found} == want
