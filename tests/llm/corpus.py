"""Small synthetic text corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's 12:30, isn't it?!  We'LL see…",
    "ΟΔΟΣ İstanbul ǅ ẞ J\u030c e\u0301 \u0301",
    "日本語のテキスト、句読点。",
    "😀👩‍👩‍👧 \U0010ffff \x00\x1c\x85\xa0\u2028\u200b",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 64 + " " + "a" * 65 + " " + "the" * 3000 + " " + "!" * 777,
    "same text twice",
    "same text twice",
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "node",
    "size",
    "count",
    "rank",
    "ids",
    "identity",
    "shard",
    "rate",
    "good",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    syllables = "ba de fi go ku la me ni po ru".split()
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, using each text's index as its ``doc_id``."""
    return create_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
