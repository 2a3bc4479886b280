"""Read and write CSV files with a header row, resolving columns by normalised header name.

Spark's CSV reader applies one header and one line ending to all input files, and cannot split files with multiline
fields. External files are therefore read as text lines, which are splittable, and reassembled into records using the
grammar below, regardless of file size.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crewlens.errors import SourceUnavailable
from crewlens.functions.text import strip
from crewlens.operators.skew import Lookup, estimate_table_bytes
from crewlens.session import get_parallelism
from crewlens.sources import files
from crewlens.sources.scratch import checkpoint, checkpoint_with_metrics
from crewlens.sources.tables import require_columns

BYTE_ORDER_MARK = "\ufeff"

# Maps normalised header names used by upstream sources to canonical column names.
HEADER_ALIASES = {
    "employeeid": "employee_id",
    "emp_id": "employee_id",
    "jobtitle": "job_title",
}

# Options for reading write_csv output from any Spark session.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TASK_BYTES = 32 * 2**20

# A quote opens a quoted field only at the start of the field. Possessive quantifiers keep matching linear.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?![\r\n]|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,\r]*+[,\r])*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. All strings round-trip unchanged."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def read_written_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read :func:`write_csv` output that is known to match ``schema`` exactly."""
    # Unquoted empty fields are null regardless of nullValue. A unique sentinel preserves "" as an empty string.
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex, mode="FAILFAST")
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    required: Iterable[str] = (),
    strict: bool = True,
) -> DataFrame:
    """Read CSV files or a directory with an explicit schema. Headers may differ between files.

    LF and CRLF line endings may be mixed. Empty lines are skipped, unquoted empty fields are null, and duplicate
    headers resolve to the leftmost column. A missing column is null, or raises an error if it is ``required``. A record
    that does not match its header or the schema types fails a ``strict`` read; otherwise its invalid fields are null.
    """
    records_df = _read_records(spark, [path] if isinstance(path, str) else path)
    position = F.struct("block", "line", "part")
    headers_df = records_df.groupBy("file").agg(
        F.min(position).alias("header_place"),
        F.min_by("record", position).alias("names"),
    )
    headers_df = headers_df.withColumn("names", parse_header(F.col("names")))
    headers_df = headers_df.select(
        "file",
        "header_place",
        _column_positions(schema.names),
        F.size("names").alias("width"),
    )
    presence_checks = [
        F.every(F.col("positions")[i] >= 0).alias(f"has_{name}")
        for i, name in enumerate(schema.names)
    ]
    headers_df, metrics = checkpoint_with_metrics(
        headers_df,
        estimate_table_bytes(headers_df.schema).alias("bytes"),
        *presence_checks,
    )
    present_columns = [
        name for name in schema.names if metrics[f"has_{name}"] is not False
    ]
    require_columns(present_columns, required, f"A file in {path}")

    data_df = (
        Lookup(headers_df, metrics["bytes"])
        .join(records_df, ["file"], "inner")
        .filter(position != F.col("header_place"))
    )
    fields_df = data_df.select(
        "positions", "width", split_fields(F.col("record")).alias("cells")
    )

    def cast_field(index: int, field: StructField) -> Column:
        raw_value = F.get("cells", F.col("positions")[index])
        text = F.when(raw_value != "", _unquote(raw_value))
        value = text.try_cast(field.dataType)
        if not strict:
            return value
        is_valid = (F.size("cells") == F.col("width")) & (
            value.isNotNull() | F.coalesce(text == "", F.lit(True))
        )
        return F.when(is_valid, value).otherwise(
            F.raise_error(f"A record in {path} does not fit its header or types")
        )

    return fields_df.select(
        [
            cast_field(index, field).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )


def split_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the CSV text in ``content`` into one row of raw fields per record, using the file reader's grammar.

    Other columns are preserved, and ``record_no`` starts at 1 in each file. Each header is resolved once and its column
    positions are attached to the file's records, which avoids a join. Missing fields are null.
    """
    other_columns = [name for name in files_df.columns if name != "content"]
    records_df = files_df.select(
        *other_columns, extract_records(F.col("content")).alias("records")
    )
    with_header_df = records_df.withColumn("names", parse_header(F.get("records", 0)))
    with_positions_df = with_header_df.select(
        *other_columns, _column_positions(columns), "records"
    )
    # A non-outer explode would make the optimizer add a size filter that parses every file a second time.
    exploded_df = with_positions_df.select(
        *other_columns,
        "positions",
        F.posexplode_outer("records").alias("record_no", "record"),
    )
    # Record counts are skewed across files. Rebalance to distribute the parsing and avoid small output files.
    fields_df = (
        exploded_df.filter(F.col("record_no") > 0)
        .hint("rebalance")
        .withColumn("cells", split_fields(F.col("record")))
    )
    field_exprs = (
        _unquote(F.get("cells", F.col("positions")[i])).alias(name)
        for i, name in enumerate(columns)
    )
    return fields_df.select(*field_exprs, *other_columns, "record_no")


def extract_records(content: Column) -> Column:
    """Split a file's content into an array of record strings, starting with the header."""
    return F.regexp_extract_all(
        F.ltrim(content, F.lit(BYTE_ORDER_MARK)), F.lit(_RECORD_PATTERN), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def parse_header(header: Column) -> Column:
    """Parse a header into normalised column names: ``' Job Title'`` and ``'JobTitle'`` both become ``job_title``."""

    def normalize_name(field: Column) -> Column:
        name = F.replace(F.lower(strip(_unquote(field))), F.lit(" "), F.lit("_"))
        return F.coalesce(
            *(
                F.when(name == alias, target)
                for alias, target in HEADER_ALIASES.items()
            ),
            name,
        )

    return F.transform(
        split_fields(F.replace(header, F.lit(BYTE_ORDER_MARK))), normalize_name
    )


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each ``record`` with its source ``file`` and position (``block``, ``line`` and ``part``)."""
    lines_df = _read_lines_with_quote_state(spark, paths)
    is_fragment = F.col("begins") | F.col("ends")
    complete_df = lines_df.filter(~is_fragment).select("file", "block", "line", "value")
    complete_df = complete_df.unionByName(
        _merge_multiline_records(lines_df.filter(is_fragment))
    )
    # A bare CR outside quotes also terminates a record.
    trimmed = F.rtrim("value", F.lit("\r"))
    parts = F.when(
        trimmed.contains("\r"), F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), 0)
    ).otherwise(F.array(trimmed))
    records_df = complete_df.select(
        "file", "block", "line", F.posexplode_outer(parts).alias("part", "record")
    )
    return records_df.filter(F.ltrim("record", F.lit(BYTE_ORDER_MARK)) != "")


def _read_lines_with_quote_state(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line's ``value``, position, ``next_closing``, and whether it ``begins`` and ``ends`` inside quotes.

    A line's quote state depends on all preceding lines. Each file block is evaluated for both possible initial states,
    then a pass over the blocks resolves the actual initial state of each.
    """
    if not all(files.exists(spark, path) for path in paths):
        raise SourceUnavailable(f"There is no CSV file at {', '.join(paths)}")
    lines_df = spark.read.text(
        [files.escape_glob(path) for path in paths], lineSep="\n"
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    value = F.col("value")
    has_quote = value.contains('"')
    lines_df = lines_df.withColumns(
        {
            "from_outside": has_quote & value.rlike(_ENDS_IN_QUOTES_PATTERN),
            "from_inside": ~has_quote
            | F.concat(F.lit('"'), value).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    # Spark packs only a few dozen files into a partition, however small they are, so coalesce to limit the task count.
    num_partitions = max(
        get_parallelism(spark),
        sum(files.size(spark, path) for path in paths) // _TASK_BYTES,
    )
    metric_exprs = F.max("block").alias("last_block"), F.bool_or("from_outside").alias(
        "any_open"
    )
    lines_df, metrics = checkpoint_with_metrics(
        lines_df.coalesce(num_partitions), *metric_exprs
    )
    if not metrics["any_open"]:
        # With no multiline records, no shuffle is needed, and literals let the optimizer prune the line merge.
        state_exprs = (
            F.lit(False).alias("begins"),
            F.lit(False).alias("ends"),
            F.lit(None).alias("next_closing"),
        )
        return lines_df.select("file", "block", "line", "value", *state_exprs)

    lines_df = checkpoint(
        _with_beginnings(lines_df, Window.partitionBy("file", "block").orderBy("line"))
    )
    begins_in_quotes = F.col("begins_from_outside")
    next_closing = F.lit(None)
    if metrics["last_block"]:
        lines_df = Lookup.measure(_compute_block_quote_states(lines_df)).join(
            lines_df, ["file", "block"]
        )
        begins_in_quotes = F.when(
            F.col("block_inside"), F.col("begins_from_inside")
        ).otherwise(begins_in_quotes)
        next_closing = F.col("next_closing")
    state_exprs = (
        begins_in_quotes.alias("begins"),
        _ends_inside_quotes(begins_in_quotes).alias("ends"),
        next_closing.alias("next_closing"),
    )
    return lines_df.select("file", "block", "line", "value", *state_exprs)


def _compute_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each block begins inside quotes, along with its ``next_closing``.

    ``next_closing`` is the position of the first line after the block that ends outside quotes.
    """
    position = F.struct("block", "line")
    agg_exprs = []
    for initial_state in ("from_outside", "from_inside"):
        ends_in_quotes = _ends_inside_quotes(F.col(f"begins_{initial_state}"))
        agg_exprs += [
            F.max_by(ends_in_quotes, "line").alias(initial_state),
            F.min(F.when(~ends_in_quotes, position)).alias(f"closing_{initial_state}"),
        ]
    blocks_df = lines_df.groupBy("file", "block").agg(*agg_exprs)
    blocks_df = _with_beginnings(blocks_df, Window.partitionBy("file").orderBy("block"))
    begins_in_quotes = F.col("begins_from_outside")
    record_end = F.when(begins_in_quotes, F.col("closing_from_inside")).otherwise(
        F.col("closing_from_outside")
    )
    following_blocks = (
        Window.partitionBy("file")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_exprs = begins_in_quotes.alias("block_inside"), F.last(record_end, True).over(
        following_blocks
    ).alias("next_closing")
    return blocks_df.select("file", "block", *state_exprs)


def _with_beginnings(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each row begins inside quotes, for both possible initial states of its window partition.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes, given its starting state. Each row
    therefore preserves, toggles or overwrites the quote state. A row's starting state is the last value set, toggled
    once for each toggling row since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(
        "flipped",
        F.count(F.when(from_outside & ~from_inside, 1)).over(preceding_rows) % 2 == 1,
    )
    is_flipped = F.col("flipped")
    df = df.withColumn(
        "last_set",
        F.last(
            F.when(from_outside == from_inside, from_outside != is_flipped), True
        ).over(preceding_rows),
    )
    start_states = {
        "begins_from_outside": F.coalesce("last_set", F.lit(False)) != is_flipped,
        "begins_from_inside": F.coalesce("last_set", F.lit(True)) != is_flipped,
    }
    return df.withColumns(start_states).drop("flipped", "last_set")


def _ends_inside_quotes(begins_in_quotes: Column) -> Column:
    return F.when(begins_in_quotes, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )


def _merge_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Lines after an unterminated quote are left unmerged."""
    position = F.struct("block", "line")
    reverse_window = Window.partitionBy("file", "block").orderBy(F.desc("line"))
    remaining_lines = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    record_end = F.coalesce(
        F.last(F.when(~F.col("ends"), position), True).over(remaining_lines),
        "next_closing",
        position,
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))[
        "value"
    ]
    grouped = fragments_df.withColumn("closing", record_end).groupBy("file", "closing")
    return grouped.agg(F.array_join(sorted_lines, "\n").alias("value")).select(
        "file", "closing.*", "value"
    )


def _column_positions(columns: Sequence[str]) -> Column:
    return F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in columns)
    ).alias("positions")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
