from functools import partial

import numpy as np
import pytest

from caretrail.llm.embeddings import embedding_classes
from caretrail.llm.quantiser import ProductQuantiser
from caretrail.llm.queries import embedding_near_dedup
from caretrail.llm.tables import read_table
from tests.llm.support import (
    collect_by_id,
    expected_components,
    run_with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import make_df

ADDED_COLUMNS = ["n_links", "component_id", "kept"]
SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_neighbours_at_cosine(vectors, cosine, rng):
    """Generate a neighbour for each unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return expected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency, 1))].tolist()
    )


def collect_components(spark, rows, **options):
    result = embedding_classes(
        make_df(spark, SCHEMA, rows).repartition(3), within="label", **options
    )
    return collect_by_id(result, *ADDED_COLUMNS)


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((1500, 30)))
    index = ProductQuantiser.fit(vectors[:1000], 30)
    list_ids, codes, errors = index.encode(vectors)
    in_list = list_ids == 3
    exact = np.linalg.norm(vectors[:, None] - vectors[in_list], axis=2)
    approximate = index.distances(vectors, 3, codes[in_list])
    assert np.all(np.abs(approximate - exact) <= errors[in_list] + 1e-4)
    assert errors.mean() < 0.5
    assert (
        1
        < index.probes(vectors, list_ids, np.sqrt(2 - 2 * 0.93)).sum(axis=1).mean()
        < 15
    )


@pytest.mark.parametrize("width", [2, 16, 64])
@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.9999])
def test_at_least_one_neighbour_probes_inverted_list_of_the_other(width, cosine):
    rng = np.random.default_rng(5)
    index = ProductQuantiser.fit(l2_normalize(rng.standard_normal((400, 16))), 50)
    anchors = l2_normalize(rng.standard_normal((5000, width)))
    vectors = np.vstack([anchors, make_neighbours_at_cosine(anchors, cosine, rng)])
    list_ids = index.encode(vectors)[0]
    probe_mask = index.probes(vectors, list_ids, np.sqrt(2 - 2 * cosine))
    probes_neighbour = probe_mask[np.arange(10_000), np.roll(list_ids, 5000)]
    assert np.all(probes_neighbour[:5000] | probes_neighbour[5000:])


def test_links_all_pairs_just_above_threshold_and_none_just_below(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((3000, 64)))
    above = make_neighbours_at_cosine(anchors[:2000], 0.930001, rng)
    below = make_neighbours_at_cosine(anchors[2000:], 0.929999, rng)
    vectors = [*anchors, *above, *below]
    rows = [
        (key, (vector * (1 + key % 7)).tolist(), 0)
        for key, vector in enumerate(vectors)
    ]
    actual = collect_components(spark, rows, max_training_rows=1500)
    expected = brute_force_components(rows)
    assert all(actual[key][0] <= n_links for key, (n_links, _, _) in expected.items())
    assert sum(n_links for n_links, _, _ in expected.values()) == 4000
    assert actual == expected


@pytest.mark.parametrize("block_rows", [512, 12])
def test_large_cluster_link_counts_are_exact_within_and_across_tiles(spark, block_rows):
    rng = np.random.default_rng(3)
    background = l2_normalize(rng.standard_normal((500, 32)))
    cluster = make_neighbours_at_cosine(np.tile(background[0], (300, 1)), 0.99, rng)
    chain = [background[1]]
    for _ in range(20):
        chain.append(make_neighbours_at_cosine(chain[-1][None], 0.95, rng)[0])
    vectors = [*background, *cluster, *cluster[:40], *chain]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (key, vector.tolist(), int(key % 10 == 0)) for key, vector in zip(ids, vectors)
    ]
    assert collect_components(
        spark, rows, block_rows=block_rows
    ) == brute_force_components(rows)


def test_finds_all_links_in_cluster_spanning_many_inverted_lists(spark):
    rng = np.random.default_rng(4)
    vectors = l2_normalize(rng.standard_normal((30_000, 64)))
    # A third of the rows are one centroid plus noise, with pairwise cosine similarity near 0.94.
    vectors[:10_000] = l2_normalize(
        l2_normalize(rng.standard_normal((1, 64))) + 0.25 * vectors[:10_000]
    )
    blocks = np.split(vectors, 60)
    n_links = np.concatenate(
        [(block @ vectors.T >= 0.93).sum(axis=1) - 1 for block in blocks]
    )
    actual = collect_components(
        spark, [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    )
    assert sum(count for count, _, _ in actual.values()) == n_links.sum()
    roots = [0] * 10_000 + list(range(10_000, 30_000))
    assert actual == {
        key: (n_links[key], root, key == root) for key, root in enumerate(roots)
    }


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [1.0, -np.inf],
    ]
    rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (3, [1e-300] * 2, 0),
    ]
    rows += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows += [
        (6, [1.0, 1.0], 1),
        (7, [1.0] * 9, 0),
        (8, [2.0] * 9, 0),
        (9, [-1.0, -1.0], 0),
    ]
    rows += [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    operator = partial(embedding_classes, within="label")
    result = run_with_conflicting_columns(
        operator, make_df(spark, SCHEMA, rows), ADDED_COLUMNS
    )
    assert collect_sorted_rows(result, "vec_id", *ADDED_COLUMNS) == [
        *[(None, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)],
        *[
            (3, 2, 1, False),
            (4, 0, 4, True),
            (5, 0, 5, True),
            (6, 0, 6, True),
            (7, 1, 7, True),
        ],
        *[(8, 1, 7, False), *((key, 0, key, True) for key in range(9, 24))],
    ]


def test_empty_input(spark):
    assert embedding_classes(make_df(spark, SCHEMA, [])).count() == 0


def test_report_matches_brute_force_on_sample(spark, sample):
    rows = read_table(spark, sample, "embeddings").collect()
    assert collect_by_id(
        embedding_near_dedup(spark, sample), *ADDED_COLUMNS
    ) == brute_force_components(rows)
