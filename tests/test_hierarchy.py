"""Tests comparing hierarchy aggregation with a brute-force ancestor traversal."""

import random

import pytest

from crewlens.operators.hierarchy import aggregate_hierarchy
from tests.helpers import create_df, collect_sorted


def make_hierarchy_with_cycles():
    rng = random.Random(5)
    return {
        **{n: n - 1 if n else None for n in range(40)},
        **{100 + n: 100 + (n + 1) % 19 for n in range(19)},
        **{200 + n: 199 + n if n else 107 for n in range(21)},
        **{300 + n: 300 + (n + 1) % 8 for n in range(8)},
        **{400: 401, 401: 400, 402: None, 403: 403},
        **{500 + n: 400 for n in range(60)},
        **{600 + n: rng.choice([None, *range(600, 680)]) for n in range(80)},
    }


def expected_hierarchy_metrics(parents):
    ancestors = {}
    for node in parents:
        visited, current = set(), parents[node]
        while current is not None and current not in visited:
            visited.add(current)
            current = parents[current]
        ancestors[node] = visited - {node}
    descendants = {
        node: [other for other in parents if node in ancestors[other]]
        for node in parents
    }
    parent_ids = list(parents.values())
    return [
        (
            n,
            parents[n],
            len(ancestors[n]),
            parent_ids.count(n),
            len(descendants[n]),
            sum(descendants[n]),
        )
        for n in sorted(parents)
    ]


@pytest.mark.parametrize(
    "parents", [make_hierarchy_with_cycles(), {1: None, 2: None}, {1: None, 2: 1}]
)
def test_aggregates_chain_cycle_and_star_topologies(spark, parents):
    nodes_df = create_df(
        spark,
        "node long, parent long, one long, own long",
        [(n, p, 1, n) for n, p in parents.items()],
    )
    assert collect_sorted(
        aggregate_hierarchy(nodes_df, ["one", "own"])
    ) == expected_hierarchy_metrics(parents)
