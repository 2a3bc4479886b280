"""Bottom-k sketches: a text's ``k`` smallest shingle hashes, as an ascending array of longs.

The smallest hashes of a set are a uniform sample of it, and the smallest hashes of a union are among the smallest of
its inputs. Sketches therefore merge losslessly, and two sketches estimate set overlap (Broder, 1997; Beyer et al.,
2007). The error scales as ``1 / sqrt(k)``, and results are exact for sets of fewer than ``k`` shingles.

Sketching is a map-only step, and all later operations are Spark expressions. A null sketch is treated as empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.columns import let
from crewlens.llm.shingles import SHINGLE_WORDS, shingle_set
from crewlens.llm.workers import map_texts_unsliced

_HEX_DIGITS = 16
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Sketches of ``k`` hashes over ``width``-word shingles. Only sketches with the same parameters are comparable."""

    k: int = 128
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.k < 2 or self.width < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle at least one word"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of each full text; empty if the text is null or has no words."""

        def get_smallest_hashes(content: bytes) -> np.ndarray:
            return shingle_set(content, self.width)[: self.k].copy()

        return map_texts_unsliced(get_smallest_hashes, text, pa.list_(pa.int64()))

    def merge(self, left: Column, right: Column) -> Column:
        """Return the union sketch. Chunks that overlap by ``width - 1`` words merge to the full text's sketch."""
        return F.slice(
            F.sort_array(
                F.array_union(_hashes_or_empty(left), _hashes_or_empty(right))
            ),
            1,
            self.k,
        )

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Group by ``keys``, including null keys, and merge each group's sketches in ``sketch_col``.

        Hashes are deduplicated across the cluster and each task emits only its ``k`` smallest per group, so groups
        can be arbitrarily large.
        """
        hashes = df.select(
            F.struct(*keys).alias("group"), F.explode_outer(sketch_col).alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(F.col("place") <= self.k)
        merged = bottom_k.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("hashes")
        )
        return merged.select("group.*", F.col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the union sketch found in both; 1 if both are empty."""
        union = self.merge(left, right)
        intersection = F.array_intersect(
            union, F.array_intersect(_hashes_or_empty(left), _hashes_or_empty(right))
        )
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles contained in ``reference``; 1 for an empty query.

        If ``reference`` holds ``k`` hashes, only hashes up to its largest can be tested. If ``query`` has none in that
        range, e.g. when it is much smaller than the reference, no estimate is possible and the result is null.
        """
        query = _hashes_or_empty(query)
        reference = _hashes_or_empty(reference)
        upper_bound = F.coalesce(F.get(reference, self.k - 1), F.lit(_MAX_HASH))
        testable_hashes = let(
            F.struct(query.alias("hashes"), upper_bound.alias("reach")),
            _hashes_within_bound,
        )
        shared_count = F.size(F.array_intersect(query, reference))
        return F.when(F.size(query) == 0, 1.0).otherwise(
            F.try_divide(shared_count, F.size(testable_hashes))
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the position of the k-th smallest hash in the hash range."""
        sketch = _hashes_or_empty(sketch)
        range_fraction = (
            F.get(sketch, self.k - 1).cast("decimal(20,0)") + _MAX_HASH + 2
        ).cast("double") / 2.0**64
        return F.coalesce((self.k - 1) / range_fraction, F.size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as 16 hexadecimal digits per hash, for data stores without an array type."""
    return F.array_join(
        F.transform(
            _hashes_or_empty(sketch),
            lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0"),
        ),
        "",
    )


def sketch_from_hex(text: Column) -> Column:
    """Deserialize a sketch written by :func:`sketch_to_hex`."""
    hex_hashes = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return _hashes_or_empty(
        F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))
    )


def _hashes_or_empty(sketch: Column) -> Column:
    return F.coalesce(sketch, F.array().cast("array<long>"))


def _hashes_within_bound(sketch_with_bound: Column) -> Column:
    return F.filter(
        sketch_with_bound["hashes"], lambda value: value <= sketch_with_bound["reach"]
    )
