"""Mix sources to target word counts by entropy balancing (Hainmueller, 2012), using only Spark expressions.

Each document gets a sampling rate, its expected number of copies. Among the rates that meet every source's target,
those with minimum relative entropy to taking each document once are ``min(max_repeats, exp(tilt * size))``, where
``tilt`` is the Lagrange multiplier of the source's constraint. Rates thus deviate most from 1 for a source's longest
documents. Newton's method solves the convex dual for the tilts, and the rates are then rounded to integer copy counts.

A null source is treated like any other. The Newton steps read a size histogram and texts are never shuffled, so the
corpus may be heavily skewed towards one source. Per-source tables are broadcast only if their measured size is small.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.columns import pack_rows, deterministic_uniform, word_count
from crewlens.operators.ranking import number_rows
from crewlens.operators.skew import Lookup, estimate_table_bytes
from crewlens.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    write_scratch_table,
)

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# Bin counts for the coarse-to-fine search for each source's sampling cutoff.
_BIN_COUNTS = (1, 2**7, 2**14)
# At this absolute tilt, the sampling rate saturates even for a one-word document.
_MAX_ABS_TILT = 1000.0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source`` and ``size`` in words. A null text has size 0."""
    return write_scratch_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )[0]


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources sorted by code point, nulls last."""
    numbered = number_rows(
        sources.select("source", "source_size"), "place", [F.asc_nulls_last("source")]
    ).rows
    index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        "source_size",
        F.lit([float(weight) for weight in weights])[index].alias("weight"),
    )


def capped_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``total_share`` of all words in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times its ``source_size``. The excess is redistributed to other sources by
    weight, or left unallocated if all are capped. A null or negative weight counts as 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * max_repeats
    sources, metrics = checkpoint_with_metrics(
        sources, F.sum("source_size").alias("words"), F.sum(weight).alias("weight")
    )
    budget = total_share * (metrics["words"] or 0)
    words_per_weight = 0.0
    prev_capped_count = 0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        is_capped = weight * words_per_weight > max_words
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count:
            break
        prev_capped_count = capped_count
    return sources.withColumn(
        "target", F.least(max_words.cast("double"), weight * words_per_weight)
    )


@dataclass(frozen=True)
class Mix:
    """A fitted source mix, holding the per-source parameters that determine each document's copy count."""

    sources: Lookup
    max_repeats: int
    seed: int

    @classmethod
    def solve(
        cls, sizes: DataFrame, targets: DataFrame, max_repeats: int, seed: int = 0
    ) -> "Mix":
        """Fit a mix from the output of :func:`document_sizes` and ``targets``, a table of ``source`` and ``target``.

        Each source's sampled word count is within half a document of its target, or of its cap if that is lower.
        Sources without a target and documents without words get no copies. Rows with the same id, source and size
        get the same copy count. For a given ``seed``, the result is independent of partitioning.
        """
        if max_repeats < 1:
            raise ValueError("max_repeats must be at least 1")
        sizes = sizes.select("doc_id", "size", _source_key().alias("key"))
        targets = targets.groupBy(_source_key().alias("key")).agg(
            F.max("target").alias("target")
        )
        initial_mix = cls(_solve_tilts(sizes, targets, max_repeats), max_repeats, seed)
        return cls(initial_mix._with_cutoffs(sizes), max_repeats, seed)

    def assign(self, sizes: DataFrame) -> DataFrame:
        """Return each row of ``sizes`` with its source's size and target, ``rate``, ``copies`` and words ``taken``."""
        df = self.sources.join(
            sizes.select("doc_id", "source", "size", _source_key().alias("key")),
            ["key"],
        )
        df = df.withColumns(
            {"rate": _sampling_rate(self.max_repeats), "copies": self._copies()}
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row of ``docs`` by its copy count and preserving all columns."""
        df = pack_rows(
            docs,
            doc_id=F.col("doc_id"),
            size=word_count(F.col("text")),
            key=_source_key(),
        )
        df = self.sources.join(df, ["key"])
        return df.select(
            "row", F.explode(F.array_repeat(F.lit(0), self._copies()))
        ).select("row.*")

    def _draw(self) -> Column:
        """Return the key that ranks a source's documents for an extra copy, by Pareto order sampling (Rosén, 1997).

        Keys range from 0 to 1 and the lowest are selected first. A larger fractional rate tends to give a lower key.
        """
        fraction = _sampling_rate(self.max_repeats) % 1
        uniform = deterministic_uniform("mix", self.seed, "doc_id", "size")
        return 1 / (1 + fraction / (1 - fraction) * (1 / uniform - 1))

    def _copies(self) -> Column:
        draw = self._draw()
        has_extra_copy = (F.floor(draw * _BIN_COUNTS[-1]) < F.col("last_bin")) | (
            draw <= F.col("last_draw")
        )
        return (
            F.floor(_sampling_rate(self.max_repeats))
            + F.when(has_extra_copy, 1).otherwise(0)
        ).cast("int")

    def _with_cutoffs(self, sizes: DataFrame) -> Lookup:
        """Find the cutoff at which each source meets its target: search successively finer bins, then single draws.

        ``room`` is the remaining word budget at the start of a ``bin``.
        """
        with_draws = self.sources.join(sizes, ["key"]).withColumn("draw", self._draw())
        draw = F.col("draw")
        words = F.col("words")
        source_window = Window.partitionBy("key")

        def filter_to_bins(cutoff_bins: DataFrame, num_bins: int) -> DataFrame:
            binned = with_draws.withColumn("bin", F.floor(draw * num_bins))
            return Lookup.measure(cutoff_bins).join(binned, ["key", "bin"], "inner")

        base_words = F.sum(F.floor(_sampling_rate(self.max_repeats)) * F.col("size"))
        cutoff_bins = with_draws.groupBy("key").agg(
            F.lit(0).alias("bin"), (F.max("target") - base_words).alias("room")
        )
        for coarse, fine in pairwise(_BIN_COUNTS):
            sub_bins = filter_to_bins(cutoff_bins, coarse).groupBy(
                "key", "room", F.floor(draw * fine).alias("bin")
            )
            preceding_words = F.sum(words).over(source_window.orderBy("bin")) - words
            sub_bins = sub_bins.agg(F.sum("size").alias("words")).withColumn(
                "room", F.col("room") - preceding_words
            )
            eligible_bins = sub_bins.filter(F.col("room") >= 0)
            cutoff_bins = eligible_bins.groupBy("key").agg(
                F.max("bin").alias("bin"), F.min("room").alias("room")
            )

        draws = (
            filter_to_bins(cutoff_bins, _BIN_COUNTS[-1])
            .groupBy("key", "bin", "room", "draw")
            .agg(F.sum("size").alias("words"))
        )
        midpoint = F.sum(words).over(source_window.orderBy(draw)) - words / 2
        draws = draws.withColumn("fitting", F.when(midpoint <= F.col("room"), draw))
        cutoffs = draws.groupBy("key").agg(
            F.max("bin").alias("last_bin"), F.max("fitting").alias("last_draw")
        )
        return Lookup.measure(self.sources.rows.join(cutoffs, "key", "left"))


def _solve_tilts(sizes: DataFrame, targets: DataFrame, max_repeats: int) -> Lookup:
    """Solve for each source's ``tilt``. Sources are disjoint, so the dual's Hessian is diagonal: one sum per source."""
    histogram = checkpoint(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = (
        histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(targets, "key", "left")
    )
    max_words = F.col("source_size") * float(max_repeats)
    sources = sources.withColumn(
        "target", F.least(F.greatest("target", F.lit(0.0)), max_words)
    )
    target = F.col("target")
    initial_values = {
        "tilt": F.when(target == 0, -_MAX_ABS_TILT)
        .when(target == max_words, _MAX_ABS_TILT)
        .otherwise(0.0),
        "low": F.least(F.log(F.try_divide(target, F.col("source_size"))), F.lit(0.0))
        - TOLERANCE,
        "high": F.lit(math.log(max_repeats) + TOLERANCE),
    }
    state = Lookup.measure(sources.withColumns(initial_values))
    for _ in range(MAX_NEWTON_STEPS):
        updated = _newton_step(state.join(histogram, ["key"]), max_repeats)
        metric_exprs = estimate_table_bytes(updated.schema).alias("bytes"), F.count_if(
            ~F.col("solved")
        ).alias("open")
        updated, metrics = checkpoint_with_metrics(updated, *metric_exprs)
        state = Lookup(updated, metrics["bytes"])
        if not metrics["open"]:
            return state
    raise RuntimeError(
        f"{metrics['open']} sources did not reach their targets in {MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(histogram: DataFrame, max_repeats: int) -> DataFrame:
    """Take a Newton step on the log expected word count; bisect if the non-smooth cap sends it outside the bracket."""
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    rate = _sampling_rate(max_repeats)
    words = F.col("words") * rate
    sums = histogram.groupBy("key", "source_size", "target", "tilt", "low", "high").agg(
        _stable_sum(words).alias("expected"),
        _stable_sum(F.when(rate < max_repeats, words * F.col("size"))).alias(
            "curvature"
        ),
    )
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, F.col("curvature")
    )
    converged = F.abs(expected - target) <= TOLERANCE * F.greatest(target, F.lit(1.0))
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    return sums.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    ).drop("expected", "curvature")


def _sampling_rate(max_repeats: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_repeats))
    )
    return F.when(
        (F.col("size") > 0) & F.col("tilt").isNotNull(), capped_rate
    ).otherwise(0.0)


def _stable_sum(value: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and exactly reproducible."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
