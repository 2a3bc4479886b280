"""Aggregation helper for reports with a fixed set of row labels."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_label(
    df: DataFrame,
    label_col: str,
    labels: Iterable[str],
    build_aggs: Callable[[str], list[Column]],
) -> DataFrame:
    """Return one row per label, with the label in ``label_col`` and the aggregates from ``build_aggs(label)``.

    All aggregates are computed in a single pass. Labels with no matching input rows still appear in the output.
    """
    label_structs = F.array(
        *(
            F.struct(F.lit(label).alias(label_col), *build_aggs(label))
            for label in labels
        )
    )
    return df.agg(label_structs.alias("lines")).select(F.inline_outer("lines"))
