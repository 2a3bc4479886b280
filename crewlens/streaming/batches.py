"""Read tables as streams and apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crewlens.errors import SourceUnavailable
from crewlens.schemas import TABLES
from crewlens.sources import files
from crewlens.sources.deliveries import require_parquet_columns
from crewlens.sources.scratch import released_afterwards
from crewlens.sources.tables import Store, require_columns
from crewlens.sources.versions import Batch

_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame (``rows``) and the checkpoint location (``progress_dir``) of the job that consumes it.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely; otherwise it stops after processing
    all available data. ``parquet_path`` is the source path when the stream reads Parquet files.
    """

    rows: DataFrame
    progress_dir: str
    interval: str | None = None
    parquet_path: str | None = None

    @classmethod
    def of_table(
        cls,
        store: Store,
        name: str,
        checkpoint_dir: str,
        files_per_batch: int = 1000,
        interval: str | None = None,
    ) -> "Feed":
        """Stream the ``NAME.parquet`` file or folder using the table's declared schema."""
        path = f"{store.folder}/{name}.parquet"
        if not files.exists(store.spark, path):
            raise SourceUnavailable(f"There is no {name}.parquet in {store.folder}")
        # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file.
        reader = store.spark.readStream.schema(TABLES[name]).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # Use a glob pattern so that the path can match either a single file or a folder.
        return cls(
            reader.parquet(f"{store.folder}/{{{name}.parquet}}"),
            checkpoint_dir,
            interval,
            path,
        )

    def start(
        self,
        batch_fn: Callable[[DataFrame, Batch], None],
        df: DataFrame | None = None,
        mode: str = "append",
        required: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch of the feed, or of a ``df`` derived from it.

        Spark replays the last batch on restart, so pass the supplied :class:`Batch` to writes to make them idempotent.
        Intermediate results are deleted after each batch. A file missing a ``required`` text column prevents a new
        job from starting, and fails a running job before that batch writes anything.
        """
        spark = self.rows.sparkSession
        df = self.rows if df is None else df
        require_columns(df.columns, required, "The feed")
        if required and self.parquet_path:
            df = df.withColumn(_FILE_COLUMN, F.col("_metadata.file_path"))
            if not files.exists(spark, self.progress_dir):
                existing_df = spark.read.schema(self.rows.schema).parquet(
                    self.parquet_path
                )
                require_parquet_columns(spark, existing_df.inputFiles(), required)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if _FILE_COLUMN in batch_df.columns:
                require_parquet_columns(
                    spark,
                    [
                        uri
                        for (uri,) in batch_df.select(_FILE_COLUMN).distinct().collect()
                    ],
                    required,
                )
            with released_afterwards(spark):
                batch_fn(
                    batch_df.drop(_FILE_COLUMN), Batch(self.progress_dir, batch_id)
                )

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
            .start()
        )
