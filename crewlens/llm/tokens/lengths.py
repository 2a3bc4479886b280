"""Exact token counts for a corpus, stored as a histogram of document lengths.

A corpus of ``n`` tokens has fewer than ``sqrt(2n) + 1`` distinct lengths, so the histogram is comparatively tiny.
Totals, quantiles and truncation statistics are all derived from its suffix sums without re-encoding the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewlens.llm.tokens.vocabulary import Vocabulary, library_encoder
from crewlens.llm.workers import map_slices
from crewlens.sources.scratch import write_scratch_table

# Suffix sums are computed within each length bucket (band), then offset by the totals of the higher buckets. Lengths
# are below 2^31, so there are at most 2^19 buckets, which bounds the size of the broadcast offsets table.
_BAND_BITS = 12


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text without truncating or adding special tokens. Null or empty text returns 0."""
    return map_slices(
        lambda texts: library_encoder(vocabulary).ids(texts).value_lengths(),
        text,
        pa.int32(),
    )


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths, with one row per distinct ``n_tokens``.

    ``n_docs`` counts documents of that length; ``longer_docs`` and ``longer_tokens`` count longer documents and their
    tokens. All input rows are counted, including duplicates. An empty corpus has no rows and totals of 0.
    """

    rows: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of_documents(cls, docs: DataFrame, vocabulary: Vocabulary) -> "LengthHistogram":
        """Build a histogram by encoding each document's ``text`` once. Other columns are ignored."""
        return cls.of_lengths(docs, token_count(F.col("text"), vocabulary))

    @classmethod
    def of_lengths(cls, docs: DataFrame, length: Column) -> "LengthHistogram":
        """Count documents by ``length``, treating null as 0. Map-side aggregation prevents skew from common lengths."""
        counts = (
            docs.select(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
            .groupBy("n_tokens")
            .count()
        )
        counts = counts.select(
            "n_tokens",
            F.shiftright("n_tokens", _BAND_BITS).alias("band"),
            F.col("count").alias("docs"),
            (F.col("count") * F.col("n_tokens")).alias("tokens"),
        )
        measures = ("docs", "tokens")
        counts, totals = write_scratch_table(
            counts, *(F.sum(name).alias(name) for name in measures)
        )

        global_window = Window.partitionBy(F.col("band") < 0).orderBy(F.desc("band"))
        band_totals = counts.groupBy("band").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        offsets = band_totals.select(
            "band",
            *(
                _exclusive_running_sum(name, global_window).alias(f"carried_{name}")
                for name in measures
            ),
        )
        band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
        rows = counts.join(F.broadcast(offsets), "band").select(
            "n_tokens",
            F.col("docs").alias("n_docs"),
            *(
                (
                    F.col(f"carried_{name}") + _exclusive_running_sum(name, band_window)
                ).alias(f"longer_{name}")
                for name in measures
            ),
        )
        return cls(rows, totals["docs"] or 0, totals["tokens"] or 0)

    def table(self) -> DataFrame:
        """Return the histogram with corpus totals, quantiles and the token count after truncating to each length."""
        return self.rows.withColumns(
            {
                "quantile": F.try_divide(
                    self.total_docs - F.col("longer_docs"), F.lit(self.total_docs)
                ),
                "truncated_tokens": self._kept(F.col("n_tokens")),
                "total_docs": F.lit(self.total_docs).cast("long"),
                "total_tokens": F.lit(self.total_tokens).cast("long"),
            }
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the nearest-rank ``n_tokens`` quantile per probability (``share``), or null for an empty corpus."""

        def build_quantile(probability: float) -> Column:
            max_longer_docs = self.total_docs - ceil(
                Fraction(str(probability)) * self.total_docs
            )
            length = F.min(
                F.when(F.col("longer_docs") <= max_longer_docs, F.col("n_tokens"))
            )
            return F.struct(
                F.lit(float(probability)).alias("share"), length.alias("n_tokens")
            )

        return self.rows.agg(
            F.array(*map(build_quantile, probabilities)).alias("all")
        ).select(F.inline("all"))

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Return truncation statistics for each context ``limit``.

        ``truncated_tokens`` counts retained tokens, ``cut_docs`` truncated documents and ``cut_tokens`` dropped tokens.
        """

        def build_limit_stats(limit: int) -> Column:
            within_limit = F.col("n_tokens") <= limit
            totals = {
                "longer_docs": self.total_docs,
                "longer_tokens": self.total_tokens,
            }
            sums = (
                F.coalesce(F.min(F.when(within_limit, F.col(name))), F.lit(n)).alias(
                    name
                )
                for name, n in totals.items()
            )
            return F.struct(F.lit(limit).cast("long").alias("limit"), *sums)

        limit_stats = self.rows.agg(
            F.array(*map(build_limit_stats, limits)).alias("all")
        ).select(F.inline("all"))
        retained_tokens = self._kept(F.col("limit"))
        return limit_stats.select(
            "limit",
            retained_tokens.alias("truncated_tokens"),
            F.col("longer_docs").alias("cut_docs"),
            (self.total_tokens - retained_tokens).alias("cut_tokens"),
        )

    def _kept(self, limit: Column) -> Column:
        return self.total_tokens - F.col("longer_tokens") + limit * F.col("longer_docs")


def _exclusive_running_sum(column_name: str, window: WindowSpec) -> Column:
    return F.sum(column_name).over(window) - F.col(column_name)
