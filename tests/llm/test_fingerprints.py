"""Tests for bottom-k sketches, using exact shingle sets as the reference."""

import pytest
from pyspark.sql import functions as F

from crewlens.llm.fingerprints import BottomK, sketch_from_hex, sketch_to_hex
from tests.helpers import create_df, collect_sorted
from tests.llm.brute_force import shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def estimate_similarities(spark, bottom_k, pairs):
    texts = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    a, b = F.col("a"), F.col("b")
    sketched = texts.withColumns({"a": bottom_k.sketch(a), "b": bottom_k.sketch(b)})
    estimates = sketched.select(
        "n",
        bottom_k.resemblance(a, b),
        bottom_k.containment(a, b),
        bottom_k.distinct_count(a),
    )
    return [row[1:] for row in collect_sorted(estimates)]


def exact_similarity(left, right):
    a, b = shingles(left), shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        len(a),
    )


def test_estimates_are_exact_for_small_sets(spark):
    text = generate_text(1, 50)
    pairs = [
        (text, replace_random_words(text, 1, 2)),
        (text[:100], text),
        (text.upper(), text),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    assert estimate_similarities(spark, BottomK(), pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    text = generate_text(2, 100_000)
    pairs = [
        (text, replace_random_words(text, 1, 1000)),
        (text, replace_random_words(text, 2, 20_000)),
    ]
    pairs += [(text[:200_000], text), (text, generate_text(3, 9999))]
    for (resemblance, containment, count), pair in zip(
        estimate_similarities(spark, BottomK(1024), pairs), pairs
    ):
        true_resemblance, true_containment, true_count = exact_similarity(*pair)
        assert resemblance == pytest.approx(true_resemblance, abs=0.05)
        assert containment == pytest.approx(true_containment, abs=0.06)
        assert count == pytest.approx(true_count, rel=0.1)


def test_containment_is_null_when_it_cannot_be_estimated(spark):
    ((_, containment, _),) = estimate_similarities(
        spark, BottomK(4), [("one short line", generate_text(4, 50_000))]
    )
    assert containment is None


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    bottom_k = BottomK(32)
    words = generate_text(5, 1000).split()
    chunks = [
        ("parts", " ".join(words[start : start + 104])) for start in range(0, 1000, 100)
    ]
    df = create_df(
        spark,
        "hash string, text string",
        [*chunks, *chunks, ("whole", " ".join(words)), (None, None)],
    )
    sketched = with_conflicting_columns(df.repartition(3)).withColumn(
        "sketch", bottom_k.sketch(F.col("text"))
    )
    merged = dict(collect_sorted(bottom_k.merge_groups(sketched, ["hash"])))
    assert (
        merged["parts"] == merged["whole"]
        and len(merged["whole"]) == 32
        and merged[None] == []
    )

    halves = create_df(
        spark, "a string, b string", [(" ".join(words[:504]), " ".join(words[500:]))]
    )
    assert collect_sorted(
        halves.select(bottom_k.merge(*map(bottom_k.sketch, (halves.a, halves.b))))
    ) == [(merged["whole"],)]


def test_sketch_hex_round_trip(spark):
    sketches = create_df(
        spark,
        "n int, sketch array<long>",
        [(0, [-(2**63), -1, 0, 5, 2**63 - 1]), (1, []), (2, None)],
    )
    decoded = sketches.select("n", sketch_from_hex(sketch_to_hex(F.col("sketch"))))
    assert collect_sorted(decoded) == [
        (0, [-(2**63), -1, 0, 5, 2**63 - 1]),
        (1, []),
        (2, []),
    ]


def test_merge_groups_returns_no_rows_for_empty_input(spark):
    sketched = documents(spark, []).withColumn(
        "sketch", BottomK().sketch(F.col("text"))
    )
    assert BottomK().merge_groups(sketched, ["doc_id"]).collect() == []
