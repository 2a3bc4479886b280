"""Log tables for streaming appends and lookups, laid out so a batch's cost is roughly proportional to its size.

Files are sorted by employee and use small pages, so Parquet's page indexes let a small batch read only the pages for
its employees. Appends are compacted like runs in a merge sort, which keeps the part count low and rewrites each row
only a logarithmic number of times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.operators.ranking import get_latest_per_key
from crewlens.operators.skew import Lookup, estimate_table_bytes
from crewlens.sources import files
from crewlens.sources.scratch import checkpoint_with_metrics
from crewlens.sources.tables import Table
from crewlens.sources.versions import Batch

PAGE_ROWS = 1024
MAX_PUSHDOWN_IDS = 256


@dataclass(frozen=True)
class Touched:
    """The employee IDs affected by a batch, and a pushdown predicate that matches all of them for data skipping."""

    ids: Lookup
    condition: Column

    @classmethod
    def by(cls, df: DataFrame) -> "Touched":
        """Build equality predicates for a few IDs, or a range predicate for many, which would hit most pages anyway."""
        ids, id_col = df.select("employee_id").dropna().distinct(), F.col("employee_id")
        aggs = (
            estimate_table_bytes(ids.schema).alias("bytes"),
            F.min(id_col).alias("first"),
            F.max(id_col).alias("last"),
        )
        ids, metrics = checkpoint_with_metrics(ids, *aggs)
        if metrics["rows"] > MAX_PUSHDOWN_IDS:
            condition = id_col.between(metrics["first"], metrics["last"])
        else:
            condition = _any_of(
                [id_col == employee_id for (employee_id,) in ids.collect()]
            )
        return cls(Lookup(ids, metrics["bytes"]), condition)

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the affected employees, pruning stored tables before any shuffle."""
        return self.ids.join(df.filter(self.condition), ["employee_id"], "left_semi")


@dataclass(frozen=True)
class EmployeeLog:
    """An append-only table sorted by employee and then by ``order``, stored in at most ``max_parts`` parts."""

    table: Table
    order: Sequence[str]
    max_parts: int = 16

    def merge(self, df: DataFrame, batch: Batch) -> None:
        """Append one batch of rows, compacting existing parts if needed."""
        sort_columns = ["employee_id", *self.order]
        parts_to_compact = self._parts_to_absorb()
        if parts_to_compact:
            existing = self.table.spark.read.schema(self.table.schema).parquet(
                *parts_to_compact
            )
            df = self.winners(existing.unionByName(df)).repartitionByRange(
                *sort_columns
            )
        target = self.table.with_options({"parquet.page.row.count.limit": PAGE_ROWS})
        target.append(
            df.sortWithinPartitions(*sort_columns),
            batch=batch,
            instead_of=parts_to_compact,
        )

    def read(
        self, affected: Touched | None = None, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read the rows for all employees, or only for the ``affected`` ones if given."""
        df = self.table.read_or_empty().select(*columns)
        return self.winners(affected.among(df) if affected else df)

    def winners(self, df: DataFrame) -> DataFrame:
        """Return all rows unchanged. Subclasses override this to deduplicate."""
        return df

    def _parts_to_absorb(self) -> list[str]:
        """Select parts to compact at ``max_parts``: the newer half, extended to any part no larger than all newer ones."""
        parts = self.table.versions.parts()
        if len(parts) < self.max_parts:
            return []
        sizes = [files.size(self.table.spark, part) for part in parts]
        midpoint = (len(parts) - 1) // 2
        candidate_starts = (
            start
            for start in range(midpoint)
            if sizes[start] <= sum(sizes[start + 1 :])
        )
        return parts[next(candidate_starts, midpoint) :]


class CompactedEmployeeLog(EmployeeLog):
    """A log deduplicated to the latest row per employee. Compaction removes superseded rows."""

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each employee in ``df``."""
        return get_latest_per_key(df, ["employee_id"], *self.order)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree. Parquet's page index checks each equality separately, but only the range of an IN."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
