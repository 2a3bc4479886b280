"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK_SIZE = 128
_RANDOM_BITS = 52


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def deterministic_uniform(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number strictly between 0 and 1, so that retries produce the same value.

    Draws in different namespaces are independent.
    """
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys), 64 - _RANDOM_BITS
    )
    return (bits + 0.5) / 2.0**_RANDOM_BITS


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in array lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array, with an initial value of 0.

    Appending copies the array, so elements are processed in chunks to keep the run time roughly linear.
    """

    def scan_chunk(scanned_chunks: Column, start: Column) -> Column:
        chunk_results = F.aggregate(
            F.slice(values, start, _SCAN_CHUNK_SIZE),
            F.slice(F.element_at(scanned_chunks, -1), -1, 1),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.array_append(
            scanned_chunks, F.slice(chunk_results, 2, _SCAN_CHUNK_SIZE)
        )

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
    )
    chunks = F.aggregate(
        chunk_starts, F.array(F.array(F.lit(0))).cast("array<array<int>>"), scan_chunk
    )
    return F.slice(F.flatten(chunks), 2, F.size(values))


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_cols`` without name collisions. Unpack with ``row.*``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
