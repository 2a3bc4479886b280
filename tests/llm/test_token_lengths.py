"""Tests for the token length histogram against aggregates computed in plain Python."""

import pytest
from pyspark.sql import functions as F

from crewlens.llm import queries
from crewlens.llm.tokens.lengths import LengthHistogram
from crewlens.llm.tokens.vocabulary import WORD_BPE, Vocabulary
from tests.helpers import assert_same_rows, create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)

LENGTHS = [0, 0, 3, 3, 3, 7, 4095, 4096, 4097, 2**31 - 1]


def expected_rows(lengths):
    return [
        (
            length,
            lengths.count(length),
            sum(other > length for other in lengths),
            sum(other for other in lengths if other > length),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
            len(lengths),
            sum(lengths),
        )
        for length in sorted(set(lengths))
    ]


def reference_token_lengths(vocabulary, texts):
    return [
        len(ids)
        for ids in vocabulary.tokenizer().encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def histogram(spark):
    df = create_df(spark, "length int", [(length or None,) for length in LENGTHS])
    return LengthHistogram.of_lengths(df, F.col("length"))


def test_suffix_sums_accumulate_across_length_buckets(histogram):
    assert collect_sorted(histogram.table()) == expected_rows(LENGTHS)


def test_truncation_supports_arbitrary_context_limits(histogram):
    limits = [0, 1, 3, 5, 4096, 100_000, 2**33]
    retained_tokens = {
        limit: sum(min(length, limit) for length in LENGTHS) for limit in limits
    }
    expected = [
        (
            limit,
            retained_tokens[limit],
            sum(n > limit for n in LENGTHS),
            sum(LENGTHS) - retained_tokens[limit],
        )
        for limit in limits
    ]
    assert collect_sorted(histogram.truncation(limits)) == expected


def test_quantiles_are_exact_at_ties(histogram):
    expected = [
        (0.0, 0),
        (0.2, 0),
        (0.21, 3),
        (0.5, 3),
        (0.6, 7),
        (0.7, 4095),
        (1.0, 2**31 - 1),
    ]
    assert (
        collect_sorted(
            histogram.quantiles([probability for probability, _ in expected])
        )
        == expected
    )


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_counts_all_tokens_in_edge_case_and_long_texts(spark, name):
    vocabulary = Vocabulary.load(name)
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 200_000)]
    result = LengthHistogram.of_documents(
        with_conflicting_columns(documents(spark, texts)), vocabulary
    )
    assert collect_sorted(result.table()) == expected_rows(
        reference_token_lengths(vocabulary, texts)
    )


def test_empty_corpus_has_zero_totals(spark):
    empty = LengthHistogram.of_documents(documents(spark, []), Vocabulary.load())
    assert (empty.total_docs, empty.total_tokens, empty.table().count()) == (0, 0, 0)
    assert collect_sorted(empty.truncation([8])) == [(8, 0, 0, 0)]
    assert collect_sorted(empty.quantiles([0.5])) == [(0.5, None)]


def test_query_covers_all_documents(spark, sample_dir):
    texts = run_corpus_sql(sample_dir, "SELECT text FROM documents")["text"].to_pylist()
    result = queries.token_length_histogram(spark, sample_dir)
    expected = expected_rows(reference_token_lengths(Vocabulary.load(), texts))
    assert_same_rows(result, create_df(spark, result.schema.toDDL(), expected))
