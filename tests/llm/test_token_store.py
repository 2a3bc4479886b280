"""Tests for token shards: write/read round trip, Parquet file layout and selective reads."""

import struct
import zlib
from itertools import accumulate, chain

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from crewlens.llm import queries
from crewlens.llm.tokens.store import ShardLayout, TokenStore
from crewlens.llm.tokens.vocabulary import Vocabulary
from tests.helpers import (
    LARGE_SCALE_CONF,
    create_df,
    get_physical_plan,
    settings,
    collect_sorted,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 1
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 300) for seed in range(300)),
    generate_text(0, 200_000),
]


def reference_token_ids(texts):
    tokenizer = Vocabulary.load().tokenizer()
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


@pytest.fixture(scope="module")
def expected():
    return reference_token_ids(TEXTS)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    layout = ShardLayout(request.param, row_group_bytes=32 << 10, page_bytes=16 << 10)
    docs = with_conflicting_columns(documents(spark, TEXTS))
    with settings(spark, LARGE_SCALE_CONF):
        store = TokenStore(spark, str(store_dir)).write(
            docs, Vocabulary.load(), EOS_TOKEN_ID, ["ids", "shard"], layout
        )
    return store, layout, sorted((store_dir / "tokens").glob("*.parquet"))


def test_documents_round_trip_with_offsets(written, expected):
    offsets = accumulate(map(len, expected), initial=0)
    rows = [
        (n, offset, len(ids), ids, "ids")
        for n, (ids, offset) in enumerate(zip(expected, offsets))
    ]
    assert (
        collect_sorted(
            written[0]
            .documents()
            .select("doc_id", "start", "n_tokens", "ids", "metadata.ids")
        )
        == rows
    )


def test_pyarrow_reads_token_stream_in_file_order(written, expected):
    _, _, paths = written
    assert len(paths) > 1
    assert [
        ids for path in paths for ids in pq.read_table(path)["ids"].to_pylist()
    ] == expected


def test_files_use_configured_encoding_row_groups_and_page_index(written):
    _, layout, paths = written
    footer = pq.read_metadata(paths[1])
    assert footer.num_row_groups > 1
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(footer.row_group(0).column, range(footer.num_columns))
    }
    expected_encoding = (
        "DICTIONARY" if layout.encoding == "dictionary" else "DELTA_BINARY_PACKED"
    )
    assert any(
        expected_encoding in encoding
        for encoding in chunks["ids.list.element"].encodings
    )
    assert (
        chunks["doc_id"].has_column_index
        and chunks["ids.list.element"].has_offset_index
    )


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (2, 50), (30_000, 150_000), (9, 9), (10**9, 10**9 + 5)]
)
def test_range_read_returns_exact_token_slice(written, expected, start, stop):
    rows = collect_sorted(written[0].tokens_between(start, stop).select("start", "ids"))
    assert [token for _, ids in rows for token in ids] == list(chain(*expected))[
        start:stop
    ]


def test_reads_use_predicate_pushdown_and_column_pruning(written):
    store = written[0]
    plan = get_physical_plan(
        store.documents().filter("doc_id = 7").select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan
    assert "GreaterThan(end_position,20)" in get_physical_plan(
        store.tokens_between(20, 30)
    )


def test_write_fails_if_store_exists(spark, written):
    with pytest.raises(AnalysisException, match="already exists"):
        written[0].write(documents(spark, ["x"]), Vocabulary.load(), EOS_TOKEN_ID)


def test_stores_rows_with_null_and_duplicate_ids(spark, tmp_path):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(5, "a"), (None, "b c"), (5, "a"), (-2, None)],
    )
    stored = (
        TokenStore(spark, str(tmp_path))
        .write(docs, Vocabulary.load(), EOS_TOKEN_ID)
        .documents()
    )
    assert collect_sorted(stored.select("start", "doc_id", "n_tokens")) == [
        (0, None, 3),
        (3, -2, 1),
        (4, 5, 2),
        (6, 5, 2),
    ]


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, []), Vocabulary.load(), EOS_TOKEN_ID
    )
    assert (
        store.documents().count()
        == store.index().count()
        == store.tokens_between(0, 9).count()
        == 0
    )


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted(
            run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
        )
    )
    token_ids = reference_token_ids(texts)
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == list(
        zip(doc_ids, offsets, map(len, token_ids), checksums)
    )
