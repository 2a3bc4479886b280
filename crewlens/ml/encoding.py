"""Fitted preprocessing: impute and standardize numeric features, and ordinal-encode categorical features.

MLlib's built-in stages use approximate medians and sample standard deviations, and ``StringIndexer`` collects every
distinct value in one process. Job title cardinality keeps growing, so the category codes are kept in a DataFrame.
"""

import json
import math
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.ml.features import FeatureSet
from crewlens.operators.percentiles import exact_percentiles
from crewlens.operators.ranking import number_rows
from crewlens.operators.skew import Lookup, estimate_table_bytes
from crewlens.schemas import INT, TEXT, schema
from crewlens.session import run_in_parallel
from crewlens.sources import files
from crewlens.sources.scratch import checkpoint, create_literal_df, released_afterwards

MISSING_CATEGORY = "Unknown"
UNSEEN_CODE = -1

_CODES_SCHEMA = schema(feature=TEXT, value=TEXT, code=INT)
_EXACT_DECIMAL_TYPE = "decimal(18,3)"


@dataclass(frozen=True)
class ScalerStats:
    """A numeric feature's imputation median, and its mean and population standard deviation after imputation."""

    median: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class Vocabulary:
    """The estimated size of a categorical feature's lookup table, and the code of its most frequent value."""

    size_in_bytes: int
    commonest: int


@dataclass(frozen=True)
class Encoder:
    """Encodes feature columns into the numeric representation that the model was trained on."""

    scales: dict[str, ScalerStats]
    vocabularies: dict[str, Vocabulary]
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet = FeatureSet()) -> "Encoder":
        """Fit imputation values, scaling statistics and vocabularies. The result is independent of row order."""
        fitted = run_in_parallel(
            df.sparkSession,
            {
                "numeric": lambda: _fit_scalers(df, features.numeric),
                "categorical": lambda: _fit_category_codes(df, features.categorical),
            },
        )
        return cls(fitted["numeric"], *fitted["categorical"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        statistics = json.loads(files.read_text(spark, f"{path}/statistics.json"))
        return cls(
            {
                name: ScalerStats(**stats)
                for name, stats in statistics["scales"].items()
            },
            {
                name: Vocabulary(**vocabulary)
                for name, vocabulary in statistics["vocabularies"].items()
            },
            spark.read.schema(_CODES_SCHEMA).parquet(f"{path}/codes"),
        )

    def save(self, path: str) -> None:
        """Write the encoder to a new folder."""
        self.codes.write.parquet(f"{path}/codes")
        statistics = {"scales": self.scales, "vocabularies": self.vocabularies}
        files.write_text(
            self.codes.sparkSession,
            f"{path}/statistics.json",
            json.dumps(statistics, default=asdict),
        )

    @property
    def columns(self) -> dict[str, str]:
        """The encoded column name for each feature, in vector order."""
        return {name: f"{name}_z" for name in self.scales} | {
            name: f"{name}_code" for name in self.vocabularies
        }

    @property
    def typical(self) -> dict[str, float]:
        """The encoded median of each numeric feature and mode of each categorical feature."""
        medians = {
            name: (stats.median - stats.mean) / stats.deviation
            for name, stats in self.scales.items()
        }
        return medians | {
            name: vocabulary.commonest for name, vocabulary in self.vocabularies.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``_z`` and ``_code`` columns. Categories not seen during fitting are encoded as -1."""
        encoded_cols = {
            self.columns[name]: (
                F.coalesce(F.col(name).cast("double"), F.lit(s.median)) - s.mean
            )
            / s.deviation
            for name, s in self.scales.items()
        }
        for name, vocabulary in self.vocabularies.items():
            code_col = self.columns[name]
            lookup_df = (
                self.codes.filter(F.col("feature") == name)
                .select("value", "code")
                .toDF("_value", code_col)
            )
            imputed_df = df.withColumn(
                "_value", F.coalesce(name, F.lit(MISSING_CATEGORY))
            )
            df = (
                Lookup(lookup_df, vocabulary.size_in_bytes)
                .join(imputed_df, ["_value"])
                .drop("_value")
            )
            encoded_cols[code_col] = F.coalesce(code_col, F.lit(UNSEEN_CODE))
        return df.withColumns(encoded_cols)

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the encoded columns into an MLlib vector column named ``features``."""
        return VectorAssembler(
            inputCols=list(self.columns.values()), outputCol="features"
        ).transform(encoded_df)

    def as_points(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and an array column of encoded features named ``features``."""
        feature_array = F.array(*self.columns.values()).cast("array<double>")
        return self.encode(df).select(
            *passthrough_cols, feature_array.alias("features")
        )


def _fit_scalers(df: DataFrame, names: tuple[str, ...]) -> dict[str, ScalerStats]:
    if not names:
        return {}
    unpivoted_df = df.select([F.col(name).cast("double") for name in names]).unpivot(
        [], list(names), "feature", "value"
    )
    # Decimal sums are exact in any order but slow, so sum over distinct values weighted by frequency.
    value = F.col("value").cast(_EXACT_DECIMAL_TYPE)
    frequency = F.col("count")
    terms = (
        frequency,
        F.when(value.isNull(), frequency),
        value * frequency,
        value * value * frequency,
    )
    with released_afterwards(df.sparkSession):
        counts_df = checkpoint(unpivoted_df.groupBy("feature", "value").count())
        jobs = {
            "sums": counts_df.groupBy("feature")
            .agg(*(F.zeroifnull(F.sum(term)) for term in terms))
            .collect,
            "medians": lambda: exact_percentiles(
                counts_df, "feature", "value", {"m": 0.5}, times="count"
            ).collect(),
        }
        results = run_in_parallel(df.sparkSession, jobs)
    medians = {row.feature: Fraction(str(row.m)) for row in results["medians"]}
    scaler_stats = {}
    for name, count, null_count, total, sum_squares in results["sums"]:
        median = medians.get(name, 0)
        mean = (Fraction(total) + null_count * median) / count
        variance = (Fraction(sum_squares) + null_count * median**2) / count - mean**2
        scaler_stats[name] = ScalerStats(
            float(median), float(mean), math.sqrt(variance) or 1.0
        )
    return {name: scaler_stats.get(name, ScalerStats(0.0, 0.0, 1.0)) for name in names}


def _fit_category_codes(
    df: DataFrame, names: tuple[str, ...]
) -> tuple[dict[str, Vocabulary], DataFrame]:
    if not names:
        return {}, create_literal_df(df.sparkSession, [], _CODES_SCHEMA)
    imputed_df = df.select(
        [
            F.coalesce(name, F.lit(MISSING_CATEGORY)).cast(TEXT).alias(name)
            for name in names
        ]
    )
    unpivoted_df = imputed_df.unpivot([], list(names), "feature", "value")
    numbered_df = number_rows(
        unpivoted_df.groupBy("feature", "value").count(),
        "code",
        ["value"],
        within="feature",
    ).rows
    codes_df = numbered_df.withColumn("code", (F.col("code") - 1).cast("int"))
    stats_df = codes_df.groupBy("feature").agg(
        estimate_table_bytes(_CODES_SCHEMA), F.max_by("code", F.struct("count", "code"))
    )
    vocabularies = {
        name: Vocabulary(size_in_bytes, mode_code)
        for name, size_in_bytes, mode_code in stats_df.collect()
    }
    return {
        name: vocabularies.get(name, Vocabulary(0, UNSEEN_CODE)) for name in names
    }, codes_df.select(_CODES_SCHEMA.names)
