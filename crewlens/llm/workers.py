"""Python worker utilities: ship the library to executors and run Arrow UDFs over size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import crewlens
from crewlens.sources import files
from crewlens.sources.scratch import new_temp_path

SOURCE_ARCHIVE_NAME = "crewlens-source.zip"
SLICE_LENGTH = 1 << 20

_ship_lock = Lock()
_kept = []


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless the session already has it as an archive."""
    package_dir = Path(crewlens.__file__).parent
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(SOURCE_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_temp_path(spark, 'code')}/{SOURCE_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def kept_between_tasks[Key, Value](
    factory: Callable[[Key], Value],
) -> Callable[[Key], Value]:
    """Cache the latest result of ``factory`` across tasks in a Python worker, until :func:`map_texts` runs there."""
    cached_func = lru_cache(maxsize=1)(factory)
    _kept.append(cached_func)
    return cached_func


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Return row slices of about a million bytes (texts) or elements (lists). A single value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_LENGTH
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of a string, binary or array column."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_bounds(batch):
                yield func(batch[row_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(values)


def map_texts(
    func: Callable[[bytes], object], texts: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the bytes of each text, treating null as empty."""
    return map_slices(partial(_apply_to_texts, func, return_type), texts, return_type)


def map_texts_unsliced(
    func: Callable[[bytes], object], texts: Column, return_type: pa.DataType
) -> Column:
    """Like :func:`map_texts`, for results that are small relative to the input texts.

    Results are returned a full batch at a time, which lets several such UDFs share one Python worker.
    """
    ship_library(SparkSession.active())

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(text)
                for row_slice in slice_bounds(batch)
                for text in to_utf8_bytes(batch[row_slice])
            ],
            return_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(texts)


def _apply_to_texts(
    func: Callable[[bytes], object], return_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    for cached_func in _kept:
        cached_func.cache_clear()
    return pa.array([func(text) for text in to_utf8_bytes(texts)], return_type)
