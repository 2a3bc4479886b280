"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm import mixing, quality
from crewlens.llm.pii.candidates import STRICT_PATTERNS
from crewlens.llm.pii.detector import Detector
from crewlens.llm.pii.examples import generate_synthetic_examples
from crewlens.llm.similarity.embeddings import embedding_components
from crewlens.llm.similarity.jaccard import jaccard_components
from crewlens.llm.tokens import bpe
from crewlens.llm.tokens.lengths import LengthHistogram
from crewlens.llm.tokens.store import TokenStore
from crewlens.llm.tokens.vocabulary import Vocabulary
from crewlens.llm.workers import map_slices
from crewlens.sources.scratch import new_temp_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mix(doc_sizes: DataFrame) -> mixing.Mix:
    """Build a mix 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most two copies per document."""
    sources = mixing.assign_weights_round_robin(
        mixing.source_sizes(doc_sizes), SOURCE_WEIGHTS
    )
    return mixing.Mix.solve(
        doc_sizes, mixing.capped_targets(sources, MIX_SHARE, MAX_REPEATS), MAX_REPEATS
    )


def train_default_detector(spark: SparkSession) -> Detector:
    """Train a PII detector on synthetic examples, so its predictions do not depend on the corpus."""
    return Detector.train(generate_synthetic_examples(spark))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count per token length, with its quantile and the tokens retained at that context length."""
    return LengthHistogram.of_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load()
    ).table()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies of each document needed for every source to reach its target size."""
    doc_sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    return build_default_mix(doc_sizes).assign(doc_sizes)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = docs.select(
        "doc_id", bpe.round_trip(F.col("text"), Vocabulary.load()).alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine similarity threshold of 0.9 and flag the one to keep per cluster."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_temp_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), EOS_TOKEN_ID
    )
    checksum = map_slices(_checksums, F.col("ids"), pa.int64())
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict matches."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", train_default_detector(spark).spans(F.col("text")).alias("found")
    )
    strict_spans = F.filter("found", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return spans_df.select(
        "doc_id",
        *(count_strict_spans(pattern.kind) for pattern in STRICT_PATTERNS),
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag whether resampling keeps it."""
    return quality.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _checksums(token_lists: pa.ListArray) -> pa.Array:
    token_ids = token_lists.values.to_numpy()
    bounds = pairwise(token_lists.offsets.to_pylist())
    return pa.array(
        [zlib.crc32(token_ids[start:end].astype("<u4")) for start, end in bounds],
        pa.int64(),
    )
