"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pytest
from crewlens.queries import attrition
from tests.helpers import create_df, collect_sorted

RNG = np.random.default_rng(6)
POINT_CLOUDS = {
    "uneven scales": RNG.normal(size=(1500, 6)) * [1, 1, 1, 5, 40, 200],
    "grid with ties": RNG.integers(0, 6, size=(900, 4)).astype(float),
    "a third are copies": np.vstack(
        [np.full((400, 3), 0.1), RNG.normal(size=(799, 3)), [[1e6, 0, 0]]]
    ),
    "fewer than five others": RNG.normal(size=(3, 2)),
    "alone": np.zeros((1, 2)),
    "nobody": np.zeros((0, 2)),
}


def as_points(spark, points):
    return create_df(
        spark, "n long, features array<double>", list(enumerate(points.tolist()))
    )


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def validate_neighbour_distances(neighbours, distances):
    """Assert that each point has distinct neighbours with correct, ascending distances, and return the distances."""
    num_points = len(distances)
    k = max(min(5, num_points - 1), 0)
    assert [row[:2] for row in neighbours] == [
        (i, rank + 1) for i in range(num_points) for rank in range(k)
    ]
    assert len({(i, j) for i, _, j, _ in neighbours}) == len(neighbours)
    actual_distances = np.array([distance for *_, distance in neighbours])
    np.testing.assert_allclose(
        actual_distances, [distances[i, j] for i, _, j, _ in neighbours], atol=1e-9
    )
    assert (np.diff(actual_distances.reshape(num_points, k)) >= 0).all()
    return actual_distances.reshape(num_points, k)


@pytest.mark.parametrize(
    ("query", "share_nearest"),
    [
        (attrition.leaver_nearest_neighbours, 1.0),
        (attrition.approx_leaver_neighbours, 0.9),
    ],
)
def test_leaver_neighbour_search_meets_minimum_recall(
    spark, sample_dir, query, share_nearest
):
    leavers = collect_sorted(
        attrition.attrition_feature_matrix(spark, sample_dir).filter(
            "is_terminated = 1"
        )
    )
    index = {row[0]: i for i, row in enumerate(leavers)}
    distances = pairwise_distances(np.array([row[2:] for row in leavers]))
    neighbours = [
        (index[a], rank, index[b], distance)
        for a, rank, b, distance in collect_sorted(query(spark, sample_dir))
    ]
    in_true_top_k = (
        validate_neighbour_distances(neighbours, distances)
        <= np.sort(distances)[:, 4:5] + 1e-9
    )
    assert in_true_top_k.mean() >= share_nearest
