"""Fingerprint incoming files and validate that they contain the required columns."""

import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crewlens.errors import SourceUnavailable
from crewlens.schemas import TEXT
from crewlens.sources import files
from crewlens.sources.tables import require_columns


def get_file_fingerprints(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Map each data file at or under ``paths`` to a hash of its path, size and modification time."""
    if not paths or not all(files.exists(spark, path) for path in paths):
        raise SourceUnavailable(f"There are no files to load at [{', '.join(paths)}]")
    files_df = spark.read.format("binaryFile").load(
        [files.escape_glob(path) for path in paths]
    )
    file_metadata = sorted(
        files_df.select("path", "length", F.unix_millis("modificationTime")).collect()
    )
    return {
        file.path: hashlib.sha256(repr(tuple(file)).encode()).hexdigest()[:24]
        for file in file_metadata
    }


def require_text_columns(
    df: DataFrame, required: Sequence[str], source_name: str
) -> None:
    """Validate that ``df`` and each of its Parquet input files contain the ``required`` text columns."""
    require_columns(df.columns, required, source_name)
    require_parquet_columns(
        df.sparkSession, [uri for uri in df.inputFiles() if ".parquet" in uri], required
    )


def require_parquet_columns(
    spark: SparkSession, uris: Sequence[str], required: Sequence[str]
) -> None:
    """Raise ``MissingColumns`` if a non-empty Parquet file is missing any of the ``required`` text columns.

    With an explicit schema, a missing column is read as null and would be loaded as if the source had sent nulls.
    This check sets a unique sentinel as the column default instead. Parquet statistics let Spark skip files that have
    all the columns, so little more than the footers is read.
    """
    if not uris or not required:
        return
    sentinel = f"\U0010ffff{uuid.uuid4().hex}"
    default_metadata = {
        "CURRENT_DEFAULT": f"'{sentinel}'",
        "EXISTS_DEFAULT": f"'{sentinel}'",
    }
    reader = spark.read.schema(
        StructType(
            [StructField(name, TEXT, metadata=default_metadata) for name in required]
        )
    )
    df = reader.parquet(*(files.escape_glob(unquote(uri)) for uri in uris)).select(
        "*", "_metadata.file_path"
    )
    invalid_df = df.filter(reduce(or_, (F.col(name) == sentinel for name in required)))
    present_columns = F.array_compact(
        F.array(*(F.when(~F.col(name).eqNullSafe(sentinel), name) for name in required))
    )
    for file_path, columns in (
        invalid_df.select("file_path", present_columns).orderBy("file_path").take(1)
    ):
        require_columns(columns, required, file_path)
