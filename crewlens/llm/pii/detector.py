"""Train a PII detector and use it to detect and redact PII spans.

Detection and redaction are column expressions over a single text. They need no IDs and no shuffle, so they are
unaffected by duplicate rows, extra columns and empty tables, and work on both batch and streaming DataFrames.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.errors import TooFewExamples
from crewlens.llm.columns import typed_literal, let, prefix_scan, deterministic_uniform
from crewlens.llm.pii.candidates import (
    PII_KINDS,
    LOOSE_PATTERNS,
    STRICT_PATTERNS,
    candidates,
    features,
    is_well_formed,
)
from crewlens.llm.pii.trees import BoostedTrees
from crewlens.sources import files
from crewlens.sources.scratch import checkpoint_with_metrics

_CANDIDATE_THRESHOLDS = [step / 50 for step in range(1, 50)]
_NEUTRAL_THRESHOLD = 0.5
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class Training:
    """Training settings: model size, calibration holdout fraction, and the weight of recall relative to precision."""

    trees: int = 16
    depth: int = 6
    learning_rate: float = 0.4
    holdout: float = 0.25
    recall_weight: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class Detector:
    """A boosted-tree model that scores loose-pattern candidates, with a score threshold for each PII kind."""

    model: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def train(cls, examples: DataFrame, config: Training = Training()) -> "Detector":
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``); null means no spans.

        A candidate is positive if it overlaps a ground-truth span of the same kind. Both classes must be present.
        """
        candidate = F.explode(
            let(
                F.coalesce("text", F.lit("")),
                lambda text: candidates(text, LOOSE_PATTERNS),
            )
        )
        is_holdout = (
            deterministic_uniform("calibration", config.seed, "text") < config.holdout
        )
        df = examples.select(
            "spans", is_holdout.alias("held_out"), candidate.alias("found")
        )
        candidate = F.col("found")
        is_pii = F.exists(
            "spans",
            lambda span: (span["kind"] == candidate["kind"])
            & _spans_overlap(span, candidate),
        )
        label = F.when(is_pii, 1.0).otherwise(0.0)
        df = df.select(
            "held_out",
            "found.kind",
            features(candidate).alias("measures"),
            label.alias("label"),
        )
        train_label = F.when(~F.col("held_out"), F.col("label"))
        df, metrics = checkpoint_with_metrics(
            df, F.min(train_label).alias("low"), F.max(train_label).alias("high")
        )
        if metrics["low"] == metrics["high"]:
            raise TooFewExamples(
                "Training needs candidates that are personal data and candidates that are not"
            )

        classifier = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.learning_rate,
            seed=config.seed,
        )
        gbt_model = classifier.fit(
            df.filter(~F.col("held_out")).withColumn(
                "features", array_to_vector("measures")
            )
        )
        model = BoostedTrees.of_model(gbt_model)
        scored_df = df.filter("held_out").select(
            "kind", "label", model.probability(F.col("measures")).alias("score")
        )
        return cls(model, calibrate_thresholds(scored_df, config.recall_weight))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by :meth:`save`."""
        saved = json.loads(files.read_text(spark, path))
        return cls(BoostedTrees(**saved["model"]), saved["thresholds"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a single new JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    def spans(self, text: Column) -> Column:
        """Return the PII spans in each full text, sorted by start and then kind. A null or empty text has none.

        Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive), a ``score`` and a
        ``strict`` flag. All well-formed strict matches are kept, even if they overlap. A loose candidate is kept if it
        meets its kind's threshold and is not contained in another span; for equal offsets, the highest score is kept.
        """

        def get_threshold(span: Column) -> Column:
            calibrated = F.try_element_at(
                typed_literal(self.thresholds, "map<string, double>"), span["kind"]
            )
            return F.coalesce(calibrated, F.lit(_NEUTRAL_THRESHOLD))

        def detect_spans(content: Column) -> Column:
            strict = F.filter(
                candidates(content, STRICT_PATTERNS),
                lambda match: is_well_formed(match),
            )
            strict = F.transform(
                strict, lambda match: _build_span(match, F.lit(1.0), strict=True)
            )
            loose = F.transform(
                candidates(content, LOOSE_PATTERNS),
                lambda match: _build_span(
                    match, let(features(match), self.model.probability), strict=False
                ),
            )
            return F.concat(
                strict,
                F.filter(loose, lambda span: span["score"] >= get_threshold(span)),
            )

        deduped = let(
            _sort_spans(let(F.coalesce(text, F.lit("")), detect_spans), _precedence),
            _drop_covered_spans,
        )
        return _sort_spans(
            deduped, lambda span: F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        )

    def redact(self, text: Column) -> Column:
        """Replace the :meth:`spans` in each text with placeholders. Nulls and texts without PII are unchanged."""
        return replace_spans(text, self.spans(text))


def calibrate_thresholds(
    scored_df: DataFrame, recall_weight: float
) -> dict[str, float]:
    """Return the ``score`` threshold per ``kind`` that maximizes F-beta against ``label``, breaking ties toward 0.5."""
    predicted = F.col("score") >= F.col("threshold")
    actual = F.col("label") == 1
    grid_df = scored_df.withColumn(
        "threshold", F.explode(typed_literal(_CANDIDATE_THRESHOLDS, "array<double>"))
    )
    f_score = F.try_divide(
        F.count_if(predicted & actual),
        recall_weight**2 * F.count_if(actual) + F.count_if(predicted),
    )
    curve_df = grid_df.groupBy("kind", "threshold").agg(f_score.alias("merit"))
    sort_key = F.struct(
        "merit", -F.abs(F.col("threshold") - _NEUTRAL_THRESHOLD), "threshold"
    )
    return dict(
        sorted(curve_df.groupBy("kind").agg(F.max_by("threshold", sort_key)).collect())
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans``, sorted by start, with placeholders like ``[EMAIL]``. Overlapping spans share the first one."""

    def rewrite(matches: Column, max_ends: Column, chunks: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            offset = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= offset,
                F.concat(_chunked_substring(chunks, offset, span["start"]), tag),
            )

        return F.concat(
            F.array_join(F.transform(matches, build_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    def replace(matches: Column) -> Column:
        running_max_ends = let(
            matches["end"], lambda ends: prefix_scan(ends, F.greatest)
        )
        text_chunks = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0
        )
        redacted = let(
            running_max_ends,
            lambda max_ends: let(
                text_chunks, lambda chunks: rewrite(matches, max_ends, chunks)
            ),
        )
        return F.when(F.size(matches) > 0, redacted).otherwise(text)

    return let(spans, replace)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. Chunking avoids scanning the UTF-8 text from its start for each offset."""
    first, last = (
        F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def _build_span(candidate: Column, score: Column, strict: bool) -> Column:
    fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(*fields, score.alias("score"), F.lit(strict).alias("strict"))


def _sort_spans(spans: Column, tie_break: Callable[[Column], Column]) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], tie_break(span).alias("tie"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def _precedence(span: Column) -> Column:
    return F.struct(~span["strict"], -span["end"], -span["score"])


def _drop_covered_spans(spans: Column) -> Column:
    def keep_uncovered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["strict"]
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    return let(
        let(spans["end"], lambda ends: prefix_scan(ends, F.greatest)), keep_uncovered
    )


def _spans_overlap(left: Column, right: Column) -> Column:
    return (left["start"] < right["end"]) & (right["start"] < left["end"])
