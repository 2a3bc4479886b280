"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing ``documents.parquet`` and
``labels.parquet``. Every stage except the last preserves its input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm import mixing, quality
from crewlens.llm.queries import read_table, train_default_detector, build_default_mix
from crewlens.llm.similarity.jaccard import drop_near_duplicates
from crewlens.llm.tokens import bpe
from crewlens.llm.tokens.vocabulary import Vocabulary
from crewlens.sources.scratch import new_temp_path, released_afterwards


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled good. Texts without words are dropped."""
    return quality.keep_selected(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows without words or without an id are not clustered."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped; null texts stay null."""
    redacted = docs.withColumn(
        "text", train_default_detector(spark).redact(F.col("text"))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Copies keep their id, and texts without words are dropped."""
    return build_default_mix(mixing.document_sizes(docs)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, token ``ids`` and ``n_tokens`` for each row. A null text has no tokens."""
    encoded = docs.select(
        "doc_id", "source", bpe.encode(F.col("text"), Vocabulary.load()).alias("ids")
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_temp_path(spark, name)
        with released_afterwards(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
