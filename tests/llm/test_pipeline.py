"""Per-stage and end-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from crewlens.llm.tokens.vocabulary import Vocabulary
from crewlens.sources.scratch import write_scratch_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK = range(0, 200, 10)
COPIES = (3, 200, 201)
PRIVATE = 202
WORDLESS = (203, 204)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [
        (
            "!! ".join(generate_text(n, 120).upper().split())
            if n in JUNK
            else generate_text(n, 120)
        )
        for n in range(200)
    ]
    texts += [
        texts[1],
        replace_random_words(texts[2], 0, 1),
        f"{generate_text(300, 120)} jo@example.org",
        None,
        "",
        generate_text(301, 20_000),
    ]
    rows = [
        (n, text, None, ("a", "b", None)[n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    rows += [(None, generate_text(302, 120), "xx", "a", None), rows[3]]
    data_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, int(n not in JUNK)) for n in range(100)]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = write_scratch_table(stage(spark, docs, corpus_dir))[0]
    return results


def ids(docs):
    return Counter(doc_id for (doc_id,) in collect_sorted(docs.select("doc_id")))


def test_stages_preserve_document_schema(stages):
    assert all(
        docs.dtypes == stages["input"].dtypes
        for name, docs in stages.items()
        if name != "encoding"
    )


def test_removes_low_quality_documents_then_duplicates(stages):
    assert set(ids(stages["input"]) - ids(stages["quality"])) == {*JUNK, *WORDLESS}
    assert set(ids(stages["quality"]) - ids(stages["near_duplicates"])) == set(COPIES)


def test_redaction_changes_only_pii(stages):
    before, after = (
        stages[name].select("doc_id", "text")
        for name in ("near_duplicates", "personal_data")
    )
    assert set(collect_sorted(after)) - set(collect_sorted(before)) == {
        (PRIVATE, f"{generate_text(300, 120)} [EMAIL]")
    }
    assert ids(stages["personal_data"]) == ids(stages["near_duplicates"])
    assert stages["personal_data"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_encoding_stage_tokenizes_mixed_corpus(stages):
    assert ids(stages["mixing"]).total() > ids(stages["personal_data"]).total()
    tokenizer = Vocabulary.load().tokenizer()
    texts = collect_sorted(stages["mixing"].select("doc_id", "text"))
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    assert collect_sorted(stages["encoding"].select("doc_id", "ids")) == expected


def test_end_to_end_run_matches_staged_output(spark, corpus_dir, stages):
    assert collect_sorted(corpus_pipeline.run(spark, corpus_dir)) == collect_sorted(
        stages["encoding"]
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), corpus_dir).collect()
            == []
        )
