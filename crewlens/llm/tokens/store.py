"""Store a tokenized corpus as Parquet list columns, optimized for predicate pushdown and column pruning.

``FOLDER/tokens`` holds the shards sorted by ascending ``doc_id``, one row per document. ``FOLDER/index`` holds each
shard's offset in the global token stream; it is written last, so a store without it is incomplete. Row groups and pages
have configured sizes and every page is in the Parquet page index: filters on ``doc_id`` or on positions skip
non-matching pages, and queries that do not select ``ids`` read no token data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.llm.tokens.vocabulary import Vocabulary, library_encoder
from crewlens.llm.workers import ship_library, slice_bounds
from crewlens.operators.skew import Lookup
from crewlens.sources.scratch import create_literal_df

_TOKEN_SCHEMA = "first_position long, end_position long, ids array<int>"
_INDEX_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class ShardLayout:
    """Parquet layout for token ids: bit-packed ``dictionary`` encoding (smaller for natural text) or ``delta``."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding of token ids: {self.encoding}")

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so check sizes every few rows instead of estimating them.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
        }


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        eos_id: int,
        metadata_cols: Sequence[str] = (),
        layout: ShardLayout = ShardLayout(),
    ) -> "TokenStore":
        """Tokenize each ``text`` in full, append ``eos_id`` and write the result. Fails if the store already exists.

        A null or empty text is stored as just ``eos_id``. Null ``doc_id`` values sort first; rows with a duplicate
        ``doc_id`` are all kept, ordered by text hash. ``metadata_cols`` are stored in a ``metadata`` struct, and
        other columns are ignored. Empty input produces an empty store.
        """
        ship_library(self.spark)
        metadata_exprs = (
            [F.struct(*metadata_cols).alias("metadata")] if metadata_cols else []
        )
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sharded_df = docs.select(
            F.col("doc_id").cast("long"), *metadata_exprs, "text"
        ).repartitionByRange(*sort_keys)
        sharded_df = sharded_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", F.spark_partition_id()
        )
        schema = StructType(
            [*sharded_df.drop("text").schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
        )
        tokens_df = sharded_df.mapInArrow(
            partial(_encode_shard, vocabulary, eos_id), schema
        )
        tokens_df.write.options(**layout.options()).parquet(f"{self.folder}/tokens")
        self._write_index()
        return self

    def index(self) -> DataFrame:
        """Return one row per shard with its ``doc_id`` range, document and token counts, and global start offset."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, optional ``metadata``, ``ids``, global ``start`` and ``n_tokens``."""
        return self._located(self._shards())

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the :meth:`documents` rows that overlap the token range ``[start, stop)``, trimmed to that range."""
        shard_end = F.col("shard_start") + F.col("n_tokens")
        overlapping_df = self.index().filter(
            (F.col("shard_start") < stop) & (shard_end > start)
        )
        shard_position = F.struct("shard", "shard_start")
        first, last = overlapping_df.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        if first is None or stop <= start:
            return self.documents().limit(0)
        shard = F.col("shard")
        tokens_df = self._shards().filter(
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (F.col("end_position") > start - first.shard_start)
            )
            & (
                (shard < last.shard)
                | (F.col("first_position") < stop - last.shard_start)
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._located(tokens_df).withColumns(
            {"ids": ids, "start": slice_start, "n_tokens": length}
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def _located(self, tokens_df: DataFrame) -> DataFrame:
        offset_lookup = Lookup.measure(self.index().select("shard", "shard_start"))
        position_cols = {
            "start": F.col("shard_start") + F.col("first_position"),
            "n_tokens": F.col("end_position") - F.col("first_position"),
        }
        joined_df = offset_lookup.join(tokens_df, ["shard"]).withColumns(position_cols)
        return joined_df.drop("shard", "shard_start", "first_position", "end_position")

    def _write_index(self) -> None:
        agg_exprs = [
            F.min("doc_id"),
            F.max("doc_id"),
            F.count("*"),
            F.max("end_position").alias("n_tokens"),
        ]
        shard_stats = sorted(self._shards().groupBy("shard").agg(*agg_exprs).collect())
        offsets = accumulate((stats.n_tokens for stats in shard_stats), initial=0)
        rows = [(*stats, offset) for stats, offset in zip(shard_stats, offsets)]
        index_df = create_literal_df(
            self.spark, rows, StructType.fromDDL(_INDEX_SCHEMA)
        )
        index_df.coalesce(1).write.parquet(f"{self.folder}/index")


def _encode_shard(
    vocabulary: Vocabulary, eos_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column of one sorted shard with token ids and shard-relative offsets."""
    tokens_written = 0
    for batch in batches:
        for row_slice in slice_bounds(batch["text"]):
            chunk = batch[row_slice]
            encoded = library_encoder(vocabulary).ids(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
            offsets_with_eos = offsets + np.arange(len(offsets))
            yield (
                chunk.drop_columns("text")
                .append_column(
                    "first_position", pa.array(tokens_written + offsets_with_eos[:-1])
                )
                .append_column(
                    "end_position", pa.array(tokens_written + offsets_with_eos[1:])
                )
                .append_column(
                    "ids",
                    pa.ListArray.from_arrays(
                        pa.array(offsets_with_eos, pa.int32()), ids
                    ),
                )
            )
            tokens_written += len(ids)
