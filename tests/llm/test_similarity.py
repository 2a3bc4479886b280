"""Tests for the metric similarity joins against a brute-force comparison of all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crewlens.llm import queries, queries_sql
from crewlens.llm.shingles import shingle_set
from crewlens.llm.similarity import metric_join
from crewlens.llm.similarity.cells import Cells, find_similar_pairs
from crewlens.llm.similarity.components import connected_components
from crewlens.llm.similarity.embeddings import UnitVectors, embedding_components
from crewlens.llm.similarity.jaccard import (
    JaccardConfig,
    ShingleSets,
    drop_near_duplicates,
    jaccard_components,
)
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    create_df,
    settings,
    collect_sorted,
)
from tests.llm.brute_force import components, shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def make_similar_texts():
    """Build clusters around the threshold, a sliding-window chain, a dense group, shared boilerplate and short texts."""
    texts = [
        replace_random_words(generate_text(seed, 20 + 15 * seed), variant, variant % 5)
        for seed in range(12)
        for variant in range(8)
    ]
    chain = generate_text(100, 900, vocabulary=10**6).split()
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 840, 6)]
    texts += [f"{generate_text(101, 200)} tail{variant}" for variant in range(60)]
    texts += [
        f"{generate_text(102, 70)} {generate_text(200 + seed, seed)}"
        for seed in range(40)
    ]
    texts += [" ".join(chain[:length]) for length in range(1, 16)]
    random.Random(0).shuffle(texts)
    return texts + EDGE_CASE_TEXTS


def make_clustered_vectors():
    """Build vectors that form tight and loose clusters, an arc of neighbours and scattered points."""
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=6) + spread * rng.normal(size=(60, 6))
        for spread in (0.01, 0.2, 0.5, 3)
    ]
    angles = np.arange(0, 3, 0.05)[:, None]
    arc = np.hstack([np.cos(angles), np.sin(angles), np.zeros((len(angles), 4))])
    return rng.permutation(np.vstack([*clusters, arc, clusters[1][:10]])).tolist()


def jaccard_at_least(percent):
    return lambda a, b: bool(a) and 100 * len(a & b) >= percent * len(a | b)


def cosine_at_least(threshold):
    return (
        lambda a, b: math.sumprod(a, b)
        / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))
        >= threshold
    )


@pytest.mark.parametrize(
    "rule",
    [
        JaccardConfig(),
        JaccardConfig(capacity=4),
        JaccardConfig(50, 3, 16),
        JaccardConfig(100),
    ],
)
def test_jaccard_components_match_brute_force(spark, rule):
    texts = make_similar_texts()
    shingle_sets = [shingles(text, rule.width) for text in texts]
    expected = [
        (n, len(shingle_sets[n]), *assignment)
        for n, assignment in enumerate(
            components(shingle_sets, jaccard_at_least(rule.percent))
        )
    ]
    assert collect_sorted(jaccard_components(documents(spark, texts), rule)) == expected


def test_long_chain_of_overlapping_texts_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(3060)]
    texts = [" ".join(words[start : start + 60]) for start in range(0, 3000, 5)]
    original_tiled, tiled_dfs = metric_join._tiled, []
    monkeypatch.setattr(
        metric_join,
        "_tiled",
        lambda *args: tiled_dfs.append(original_tiled(*args)) or tiled_dfs[0],
    )
    result = jaccard_components(documents(spark, texts), JaccardConfig(capacity=4))
    assert collect_sorted(result) == [
        (n, 56, 0, 1 if n in (0, 599) else 2) for n in range(600)
    ]
    # The chain spans 150 blocks, but each text shares a rare shingle with at most about 20 others.
    assert tiled_dfs[0].count() < 25 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    assert collect_sorted(jaccard_components(documents(spark, texts))) == [
        (0, 10, 0, 1),
        (1, 8, 0, 1),
        (2, 7, 2, 0),
    ]


def test_duplicate_ids_merge_components(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (1, replace_random_words(text_a, 1, 1)),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (9, replace_random_words(text_b, 1, 1)),
    ]
    result = jaccard_components(
        create_df(spark, "doc_id long, text string", rows)
    ).drop("n_shingles")
    assert collect_sorted(result) == [
        (1, 1, 2),
        (5, 1, 1),
        (5, 1, 2),
        (5, 1, 2),
        (9, 1, 1),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 100_000)
    texts = [
        f"{prefix} {generate_text(2, 50_000)}",
        f"{prefix} {generate_text(3, 50_000)}",
    ]
    result = jaccard_components(
        documents(spark, [*texts, replace_random_words(texts[0], 0, 500)])
    )
    assert collect_sorted(result.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_deduplication_keeps_one_id_per_component_and_all_columns(spark, any_scale):
    text = generate_text(1, 200)
    rows = [
        (9, text),
        (-4, replace_random_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
        (5, "twice"),
        (5, "twice"),
    ]
    rows += [(100 + i, text.upper()) for i in range(30)]
    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        docs.filter("doc_id IS NULL OR doc_id IN (-4, 5, 7, 8)").distinct(),
    )


@pytest.mark.parametrize("threshold, capacity", [(0.9, 4096), (0.9, 16), (0.995, 4)])
def test_embedding_components_match_brute_force(spark, threshold, capacity):
    vectors = make_clustered_vectors()
    assignments = components(vectors, cosine_at_least(threshold))
    df = create_df(
        spark, "vec_id long, embedding array<double>", list(enumerate(vectors))
    ).repartition(3)
    expected = [
        (n, degree, root, n == root) for n, (root, degree) in enumerate(assignments)
    ]
    assert collect_sorted(embedding_components(df, threshold, capacity)) == expected


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    same_direction = [[1.0, 0.0], [1.0, 0.0], [1e300, 0.0], [5e-324, -0.0]]
    at_threshold = [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0]]
    rows = [*enumerate([*invalid, *same_direction, *at_threshold]), (None, [1.0, 0.0])]
    vectors = with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )
    assert collect_sorted(embedding_components(vectors)) == [
        *((n, 0, n, True) for n in range(12)),
        *((n, 3, 12, n == 12) for n in range(12, 16)),
        (16, 1, 16, True),
        (17, 1, 16, False),
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 1536])
def test_cosine_threshold_is_accurate_beyond_float32_precision(dimensions):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, 2)))[0].T
    cosines = 0.9 + np.outer([-1, 1], np.logspace(-13, -5, 50)).ravel()
    vectors = np.vstack(
        [basis[0], np.column_stack([cosines, np.sqrt(1 - cosines**2)]) @ basis]
    )
    (is_similar,) = UnitVectors(0.9, pa.array(list(vectors))).links(
        np.arange(1), np.arange(1, 101)
    )
    assert is_similar.tolist() == [False] * 50 + [True] * 50


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert (
        embedding_components(
            create_df(spark, "vec_id long, embedding array<float>", [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("among_homes", [True, False])
@pytest.mark.parametrize("space", ["sets", "vectors"])
def test_recursive_partitioning_finds_each_similar_pair_once(space, among_homes):
    if space == "sets":
        shingle_sets = [
            shingle_set(text.encode()) for text in make_similar_texts()[:300]
        ]
        points = ShingleSets(80, pa.array(shingle_sets))
    else:
        points = UnitVectors(0.98, pa.array(make_clustered_vectors()[:300]))
    points.direct_pairs = 4
    indices = np.arange(300)
    similar_pairs = zip(*np.nonzero(np.triu(points.links(indices, indices), 1)))
    expected = Counter(
        (a, b) for a, b in similar_pairs if a < 200 and (among_homes or b >= 200)
    )
    batches = find_similar_pairs(points, indices[:200], indices[200:], among_homes)
    assert (
        Counter(tuple(sorted(pair)) for batch in batches for pair in zip(*batch))
        == expected
    )


@pytest.mark.parametrize("among_homes", [True, False])
def test_tile_is_compared_in_chunks_when_pivots_cannot_prune(among_homes):
    vectors = np.random.default_rng(0).normal(size=(5000, 32))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similar_pairs = zip(
        *np.nonzero(np.triu(unit_vectors[:2500] @ unit_vectors.T >= 0.6, 1))
    )
    expected = Counter((a, b) for a, b in similar_pairs if among_homes or b >= 2500)
    batches = find_similar_pairs(
        UnitVectors(0.6, pa.array(list(vectors))),
        *np.split(np.arange(5000), 2),
        among_homes,
    )
    assert (
        expected
        and Counter(pair for batch in batches for pair in zip(*batch)) == expected
    )


def test_boundary_windows_are_empty_between_distant_clusters():
    vectors = np.repeat(np.eye(8), 20, axis=0) + 0.01 * np.random.default_rng(0).normal(
        size=(160, 8)
    )
    points = UnitVectors(0.9, pa.array(vectors.tolist()))
    indices = np.arange(160)
    cells = Cells.around(points, indices[::10], indices, np.zeros(160, bool))
    assert (
        cells.home.tolist() == (indices // 20).tolist()
        and cells.core.all()
        and not cells.visits.any()
    )


def test_connected_components_with_more_edges_than_fit_in_one_task(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 600)
    path = nodes[:300]
    leaves = nodes[300:]
    hub = 10**6
    edges = [
        *zip(path, path[1:]),
        *((hub, leaf) for leaf in leaves),
        (2000, 2000),
        (None, 1),
    ]
    expected = [
        (node, min(component))
        for component in (path, [*leaves, hub])
        for node in component
        if node != min(component)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        result = connected_components(
            create_df(spark, "a long, b long", edges).repartition(5)
        )
    assert collect_sorted(result) == sorted(expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, queries_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=["documents", "embeddings"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
