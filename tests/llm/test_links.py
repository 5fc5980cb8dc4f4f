import random

from caretrail.llm.frames import bounded_sample
from caretrail.llm.links import find_components
from tests.llm.support import collect_by_id, expected_components
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df


def test_connected_components_merge_across_blocks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in chain),
    ]
    edges_df = make_df(spark, "node long, parent long", edges).repartition(6)
    components = expected_components({node for edge in edges for node in edge}, edges)
    expected = {
        node: root for node, (_, root, is_root) in components.items() if not is_root
    }
    assert (
        collect_by_id(find_components(edges_df, edges_per_block=40), "root") == expected
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 100) for n in (1, 7)
    )
    assert len(collect_sorted_rows(first)) == 100
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
    assert bounded_sample(spark.range(30), "id", 100).count() == 30
