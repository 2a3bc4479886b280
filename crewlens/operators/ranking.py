"""Global ranks and row numbers, computed without shuffling a whole table into a single partition."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.sources.scratch import checkpoint

# monotonically_increasing_id() stores the per-partition row index in this many low bits, below the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """Numbered rows, with the size of each independently numbered group."""

    rows: DataFrame
    group_sizes: dict[Any, int]

    @property
    def count(self) -> int:
        """The total number of rows."""
        return sum(self.group_sizes.values())


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` with their ``rank``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    # These few rows fit in one partition. A key that is always 0 avoids Spark's warning about unpartitioned windows.
    window = Window.partitionBy(F.hash(top_df.columns[0]) % 1).orderBy(*order_by)
    return top_df.select(F.row_number().over(window).alias("rank"), "*")


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    within: str | None = None,
) -> NumberedRows:
    """Number rows from 1 by ``order_by``, or in their existing order if it is empty.

    The rows are range-sorted and checkpointed; each row's number is its position in its partition plus the sizes
    of the preceding partitions. ``within`` restarts the numbering for each value of a low-cardinality, non-null
    column. The groups can be of any size.
    """
    group_cols = [within] if within else []
    sort_cols = [*group_cols, *order_by]
    indexed_df = checkpoint(
        (df.orderBy(*sort_cols) if sort_cols else df).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_expr = F.shiftright(output_col, _ROW_BITS).cast("int")

    partition_sizes: Counter = Counter()
    group_sizes: Counter = Counter()
    partition_stats = (
        indexed_df.groupBy(partition_expr.alias("_partition"), *group_cols)
        .agg(F.count("*"), F.min(output_col))
        .collect()
    )
    for partition_id, *group, size, _ in sorted(
        partition_stats, key=lambda row: row[-1]
    ):
        partition_sizes[partition_id] += size
        group_sizes[group[0] if group else None] += size

    offsets = accumulate(
        (
            partition_sizes[partition_id]
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_number = (
        F.get(_long_array(offsets), partition_expr)
        + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
        + 1
    )
    if within and group_sizes:
        group_offsets = zip(group_sizes, accumulate(group_sizes.values(), initial=0))
        row_number -= F.coalesce(
            *(F.when(F.col(within) == group, offset) for group, offset in group_offsets)
        )
    return NumberedRows(
        indexed_df.withColumn(output_col, row_number), dict(group_sizes)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, nulls lowest. Uses partial aggregation before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    )
    return latest_df.select(*keys, "_last.*").select(df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _long_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
