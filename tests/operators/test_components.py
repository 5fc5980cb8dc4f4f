import random

import pytest

from caretrail.operators.components import connected_components, link_to_smallest
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def find_roots_by_label_propagation(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, root) for node, root in labels.items() if node != root)


def tangle():
    rng = random.Random(5)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [
        (7, 7),
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "edges",
    [[], [(n, n + 1) for n in range(200)], [(999, n) for n in range(500)], tangle()],
    ids=["none", "long chain", "hub", "tangle"],
)
def test_connected_components_match_brute_force(spark, edges):
    roots = connected_components(make_df(spark, "node int, parent int", edges))
    assert collect_sorted_rows(
        roots, "node", "root"
    ) == find_roots_by_label_propagation(edges)


def test_link_to_smallest_emits_one_edge_per_non_root_member(spark):
    members = [(n, "big") for n in range(1000)] + [
        (2000, None),
        (2001, None),
        (2002, "alone"),
    ]
    edges = link_to_smallest(
        make_df(spark, "id int, shared string", members), "id", ["shared"]
    )
    assert collect_sorted_rows(edges) == [(n, 0) for n in range(1, 1000)]
