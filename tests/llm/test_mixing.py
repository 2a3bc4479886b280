"""Tests for source mixing against targets and exponential tilts computed by hand or by bisection."""

import math
import random
from collections import Counter, defaultdict

import pytest

from crewlens.llm import mixing, queries
from tests.helpers import (
    LARGE_SCALE_CONF,
    create_df,
    get_physical_plan,
    settings,
    collect_sorted,
)
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns

SIZES_SCHEMA = "doc_id long, source string, size long"


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = {
            name: 2 * source_sizes[name]
            for name, share in shares.items()
            if share > 2 * source_sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_meets_targets(rows):
    groups = group_by_source(rows)
    targets = expected_targets(
        {source: sum(row.size for row in group) for source, group in groups.items()}
    )
    for source, group in groups.items():
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert group[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=2e-6, abs=2e-6
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in group
        )


def make_skewed_sizes():
    rng = random.Random(0)
    sources = ["hot"] * 10 + [
        "Z",
        "a",
        "é",
        "\uffff",
        "😀",
        "",
        None,
        "mid",
        "mid",
        "mid",
    ]
    rows = [
        (n, rng.choice(sources), int(rng.lognormvariate(4, 1.5))) for n in range(2000)
    ]
    return [
        *rows,
        (2000, "one", 1),
        (2001, "wordless", 0),
        (2002, "giant", 90_000),
        (2003, "giant", 1),
    ]


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [("a", 10, 3.0), ("b", 100, 1.0), ("c", 70, 2.0), ("d", 20, None)]
    targets = mixing.capped_targets(
        create_df(spark, "source string, source_size long, weight double", rows), 1.5, 2
    )
    assert collect_sorted(targets.select("source", "target")) == [
        ("a", 20),
        ("b", 140),
        ("c", 140),
        ("d", 0),
    ]


def test_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    sizes = create_df(spark, SIZES_SCHEMA, make_skewed_sizes())
    rows = queries.build_default_mix(sizes).assign(sizes).collect()
    assert_meets_targets(rows)
    with settings(spark, LARGE_SCALE_CONF | {"spark.crewlens.hotKeyRows": "500"}):
        repartitioned_rows = (
            queries.build_default_mix(sizes.repartition(7)).assign(sizes).collect()
        )
    assert sorted(repartitioned_rows) == sorted(rows)


@pytest.mark.parametrize("target", [0, 3, 400, 1111, 1500, 3330, 9999])
def test_rates_match_exponential_tilt_from_bisection(spark, target):
    lengths = [1, 10, 100, 1000]
    sizes = create_df(
        spark,
        SIZES_SCHEMA,
        [(n, "s", length) for n, length in enumerate(lengths)] + [(9, "no target", 5)],
    )
    mix = mixing.Mix.solve(
        sizes,
        create_df(spark, "source string, target double", [("s", target)]),
        max_repeats=3,
    )
    low, high = -50.0, 2.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = [math.exp(min(tilt * length, math.log(3))) for length in lengths]
        low, high = (
            (tilt, high) if math.sumprod(rates, lengths) < target else (low, tilt)
        )
    actual = [
        rate for _, rate in collect_sorted(mix.assign(sizes).select("doc_id", "rate"))
    ]
    assert actual == pytest.approx([*rates, 0], abs=1e-3)


def test_apply_replicates_full_rows_by_copy_count(spark):
    rows = [(n, "a b\tc\n" * (n % 7 + 1), ("x", "y", None)[n % 3]) for n in range(60)]
    rows += [
        (60, None, "x"),
        (61, " ", "y"),
        (None, "no id", "x"),
        (62, "word " * 200_000, "z"),
        rows[0],
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    sizes = mixing.document_sizes(docs)
    mix = queries.build_default_mix(sizes)
    expected = Counter()
    for doc_id, copies in collect_sorted(mix.assign(sizes).select("doc_id", "copies")):
        expected[doc_id] += copies
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns and set(collect_sorted(mixed)) <= set(
        collect_sorted(docs)
    )
    assert Counter(row[0] for row in collect_sorted(mixed)) == expected
    assert (expected[60], expected[61], expected[None], expected[0]) == (0, 0, 2, 4)


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, "doc_id long, text string, source string", [])
    assert (
        queries.build_default_mix(mixing.document_sizes(docs)).apply(docs).collect()
        == []
    )


def test_query_computes_all_document_sizes_without_python_udfs(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    sizes = run_corpus_sql(
        sample_dir,
        r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents",
    )
    assert collect_sorted(result.select("doc_id", "size")) == collect_sorted(sizes)
    assert_meets_targets(result.collect())
    assert "Python" not in get_physical_plan(result)
