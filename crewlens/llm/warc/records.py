"""WARC records as rows of ``headers`` (an ordered array of ``name``/``value`` structs) and a binary ``block``."""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewlens.llm.columns import let
from crewlens.llm.workers import SLICE_LENGTH, ship_library, slice_bounds

HEADERS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
PARSED_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": HEADERS_TYPE,
        "block": pa.binary(),
        "error": pa.string(),
    }
)

# This delimiter terminates both a record's headers and its block.
DOUBLE_CRLF = b"\r\n\r\n"

_UNSPLIT_PARTITION_BYTES = 1 << 44
_VERSION_LINE = re.compile(rb"\s*WARC/\d+\.\d+\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if it is missing."""
    matches = F.filter(headers, lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def labelled_digest(sha1_hex: Column) -> Column:
    """Format a hex SHA-1 as a WARC labelled digest: ``sha1:`` followed by 32 Base32 digits."""
    return F.concat(F.lit("sha1:"), let(sha1_hex, _base32))


def digest_matches(declared: Column, content: Column) -> Column:
    """Check ``content`` against a labelled MD5, SHA-1, SHA-256 or SHA-512 in hex or Base32; null for other formats."""
    algorithm = F.replace(F.lower(F.substring_index(declared, ":", 1)), F.lit("-"))
    expected = F.replace(F.upper(F.substring_index(declared, ":", -1)), F.lit("="))
    digests = {"md5": F.md5(content), "sha1": F.sha1(content)} | {
        f"sha{n}": F.sha2(content, n) for n in (256, 512)
    }

    def matches_expected(digest: Column) -> Column:
        encodings = F.upper(digest), _base32(digest)
        return F.coalesce(
            *(
                F.when(F.length(actual) == F.length(expected), actual == expected)
                for actual in encodings
            )
        )

    return let(
        F.coalesce(
            *(F.when(algorithm == name, digest) for name, digest in digests.items())
        ),
        matches_expected,
    )


def record_id(name: Column) -> Column:
    """Build a deterministic record id (UUIDv5 of ``name``) that is stable across retries and reruns."""
    url_namespace = F.unhex(F.lit("6ba7b8119dad11d180b400c04fd430c8"))

    def format_id(digest: Column) -> Column:
        variant = F.translate(
            F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        parts = [
            F.substring(digest, start, length)
            for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(F.sha1(F.concat(url_namespace, name.cast("binary"))), format_id)


def build_headers(fields: Mapping[str, Column], block: Column) -> Column:
    """Build the headers for ``block``: the non-null ``fields``, followed by the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(F.sha1(block)),
        "Content-Length": F.octet_length(block),
    }
    pairs = (
        F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    )
    return F.filter(F.array(*pairs), lambda field: field["value"].isNotNull())


def write_records(
    records_df: DataFrame, output_dir: str, compress: bool = True
) -> None:
    """Write one WARC file per partition to a new directory, using Spark's commit protocol.

    ``Content-Length`` is recomputed, null blocks are written as empty, and line breaks in headers become spaces.
    """
    block = F.coalesce("block", F.lit(b""))
    fields = F.filter(
        "headers", lambda field: F.lower(field["name"]) != "content-length"
    )
    lines = F.transform(
        fields, lambda field: F.concat(field["name"], F.lit(": "), field["value"])
    )
    lines = F.transform(lines, lambda line: F.regexp_replace(line, r"[\r\n]+", " "))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        lines,
        F.format_string("Content-Length: %d", F.octet_length(block)),
    )
    # The text writer passes bytes through unchanged, even if they are not valid UTF-8.
    serialized = F.concat(header.cast("binary"), F.lit(DOUBLE_CRLF), block).cast(
        "string"
    )
    writer = records_df.select(serialized).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(
        output_dir,
        compression="gzip" if compress else "none",
        lineSep=DOUBLE_CRLF.decode(),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records at ``path``, with their source ``file`` and an ``error`` that is null for valid records.

    Files may be uncompressed, or named ``*.gz`` and compressed per file or per record. Each file is streamed by a
    single task regardless of size, because record boundaries depend on the lengths of all preceding records. Corrupt
    input produces a row with an ``error``, and parsing resumes at the next record.
    """
    ship_library(spark)
    compressed_df = spark.read.text(
        path, lineSep=DOUBLE_CRLF.decode(), pathGlobFilter="*.gz"
    )
    uncompressed_df = _session_without_file_splitting(spark).read.text(
        path, lineSep=DOUBLE_CRLF.decode()
    )
    uncompressed_df = uncompressed_df.where(
        ~F.col("_metadata.file_name").endswith(".gz")
    )
    columns = F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary")
    chunks_df = compressed_df.select(*columns).union(uncompressed_df.select(*columns))
    return chunks_df.mapInArrow(_read_files, from_arrow_schema(PARSED_RECORD_SCHEMA))


def parse_headers(header_text: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into ``(name, value)`` pairs, unfolding continuation lines."""
    fields = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def _base32(hex_digits: Column) -> Column:
    """Convert hex to unpadded Base32, encoding each group of ten hex digits as eight Base32 digits."""

    def encode_group(start: Column) -> Column:
        return F.lpad(
            F.conv(F.rpad(F.substring(hex_digits, start, 10), 10, "0"), 16, 32), 8, "0"
        )

    digits = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(hex_digits), F.lit(10)), encode_group
        ),
        "",
    )
    return F.translate(
        F.left(digits, F.ceil(F.length(hex_digits) * 8 / 10)),
        _CONV_DIGITS,
        _BASE32_DIGITS,
    )


def _session_without_file_splitting(spark: SparkSession) -> SparkSession:
    """Create a session with ``spark``'s config and one scan task per file. Its scans stay unsplit in any query."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{key}", _UNSPLIT_PARTITION_BYTES)
    return session


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for row_slice in slice_bounds(batch["value"])
        for chunk in zip(
            batch["path"][row_slice].to_pylist(),
            batch["value"][row_slice].to_pylist(),
            strict=True,
        )
    )
    buffer, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        for record in _assemble_records(map(itemgetter(1), file_chunks)):
            buffer.append({"file": path, **record})
            buffered_bytes += len(record["block"]) + 100 * len(record["headers"])
            if buffered_bytes > SLICE_LENGTH:
                yield pa.RecordBatch.from_pylist(buffer, PARSED_RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, PARSED_RECORD_SCHEMA)


def _assemble_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Reassemble records from a file split on blank lines. Only ``Content-Length`` determines where a block ends."""
    headers = None
    content_length = 0
    block = bytearray()
    skipping = False
    for chunk in chunks:
        if headers is not None:
            remaining = content_length - len(block)
            if len(chunk) < remaining:
                block += chunk + DOUBLE_CRLF
                continue
            # If the block ends in line breaks, the delimiter matched inside it and this chunk starts the next record.
            block = block[:content_length] + chunk[: max(remaining, 0)]
            chunk = chunk[max(remaining, 0) :]
            skipping = bool(chunk.strip()) and not _VERSION_LINE.match(chunk)
            yield {
                "headers": headers,
                "block": bytes(block),
                "error": "wrong Content-Length" if skipping else None,
            }
            headers = None
        if _VERSION_LINE.match(chunk):
            fields = parse_headers(chunk.decode(errors="replace"))
            declared_length = next(
                (value for name, value in fields if name.lower() == "content-length"),
                "",
            )
            skipping = not re.fullmatch("[0-9]{1,18}", declared_length)
            if skipping:
                yield {"headers": fields, "block": b"", "error": "no Content-Length"}
            else:
                headers = fields
                content_length = int(declared_length)
                block = bytearray()
        elif chunk.strip() and not skipping:
            skipping = True
            yield {"headers": [], "block": chunk, "error": "not a WARC record"}
    if headers is not None:
        error = "truncated record" if content_length else None
        yield {
            "headers": headers,
            "block": bytes(block[: -len(DOUBLE_CRLF)]),
            "error": error,
        }
