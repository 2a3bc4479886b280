"""Streaming job that builds market pay bands from wage service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewlens.operators import wages
from crewlens.schemas import BAND, LONG, schema, text_schema
from crewlens.sources.scratch import checkpoint
from crewlens.sources.tables import Store
from crewlens.sources.versions import Batch
from crewlens.streaming.batches import Feed


class LiveWageBands:
    """Maintains a pay band per mapped job title. Late-arriving responses never overwrite newer ones.

    Streaming state holds only the latest entry per series, so it grows with the number of series, not responses.
    """

    def __init__(self, store: Store):
        self.table = store.table(
            "wage_bands",
            schema(text_schema("job_title", "series_id"), BAND, response_id=LONG),
        )

    def follow(self, responses: Feed, title_series: DataFrame) -> StreamingQuery:
        """Overwrite the bands after each batch, skipping failed and malformed responses."""

        def overwrite_bands(latest_wages: DataFrame, batch: Batch) -> None:
            # Write replayed batches too: the overwrite is idempotent, and the batch must be consumed to advance state.
            self.table.replace(wages.wage_bands(title_series, checkpoint(latest_wages)))

        latest_wages = wages.get_latest_wages(
            wages.extract_wage_entries(wages.parse_responses(responses.rows))
        )
        return responses.start(overwrite_bands, latest_wages, mode="complete")

    def bands(self) -> DataFrame:
        """Return the current pay bands."""
        return self.table.read_or_empty()
