"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewlens.llm import queries
from crewlens.llm.tokens import bpe
from crewlens.llm.tokens.merging import SHORT_WORD_PARTS, MergeTable
from crewlens.llm.tokens.vocabulary import WORD_BPE, TextEncoder, Vocabulary
from tests.helpers import create_df, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aethJS '.,=<1Σ\n",
    "\u0301",
    "\u030c",
    "\u0338",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[WORD_BPE, "byte_bpe_50k.json"])
def vocabulary(request):
    return Vocabulary.load(request.param)


@pytest.fixture(scope="module")
def coders(vocabulary):
    return vocabulary.tokenizer(), TextEncoder(
        vocabulary, bpe.RankArrayEncoder(vocabulary), cache_bytes=2000
    )


def test_round_trip_matches_reference_for_edge_case_and_long_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    reference = vocabulary.tokenizer()
    token_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (n, ids, reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(token_ids)
    ]

    result = docs.select(
        "doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("both")
    ).select("doc_id", "both.*")
    assert collect_sorted(result) == expected
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    assert (
        collect_sorted(
            encoded.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
        )
        == expected
    )


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_when_cache_overflows(coders, texts):
    reference, encoder = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("length", [5, SHORT_WORD_PARTS + 1])
def test_leftmost_pair_merges_first_on_rank_tie(length):
    table = MergeTable({"a": 0, "aa": 1}, [("a", "a")])
    (merged,) = table.merge([[0] * length])
    assert np.frombuffer(merged, np.int32).tolist() == [1] * (length // 2) + [0]


def test_decode_skips_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, []), (2, [320, -1, None, 999_999, 321]), (3, [322])],
    )
    decoded = ids_df.select("n", bpe.decode(F.col("ids"), Vocabulary.load()))
    assert collect_sorted(decoded) == [
        (0, ""),
        (1, ""),
        (2, "a</w> b</w>"),
        (3, "c</w>"),
    ]


def test_encode_returns_no_rows_for_empty_input(spark):
    assert (
        documents(spark, [])
        .select(bpe.encode(F.col("text"), Vocabulary.load()))
        .collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config():
    config = Vocabulary.load().settings()
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(None, Vocabulary(json.dumps(config)))


def test_query_matches_reference_digests_without_shuffle(spark, sample_dir):
    reference = Vocabulary.load().tokenizer()
    expected = []
    for doc_id, text in collect_sorted(
        run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    result = queries.bpe_round_trip(spark, sample_dir)
    assert collect_sorted(result) == expected
    assert "Exchange" not in get_physical_plan(result)
