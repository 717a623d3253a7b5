"""Stream ``ready_trips`` rows into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.plans.incremental.star_load import daily_totals
from farehouse.plans.star.store import Star, add_delivery
from farehouse.sources.journal import Journal
from farehouse.sources.tables import stream_table
from farehouse.sources.workspace import new_folder_path
from farehouse.streaming.runner import delivery_name, start_foreach_batch


def _check_star_ownership(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if another job built the star schema.

    The checkpoint only reflects which rows are already loaded if this stream performed the initial load.
    """
    entries = Journal(spark, path).entries
    if entries and entries[0].step != delivery_name(0):
        raise ValueError(
            f"The star at {path} was built by another job, whose rows the stream would load again."
        )


def start_star_load(
    trips: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load each micro-batch into the star schema at ``path``, committing new dimension and fact rows atomically.

    Raises ``ValueError`` if another job has built or rebuilt the star schema.
    """
    _check_star_ownership(trips.sparkSession, path)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        _check_star_ownership(batch_df.sparkSession, path)
        add_delivery(batch_df, path, delivery_name(batch_id), columnar=False)

    return start_foreach_batch(trips, load_batch, path, trigger_interval)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Load the ``ready_trips`` files added since the last run and return the star schema's daily totals."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/star"
    start_star_load(
        stream_table(spark, data_dir, "ready_trips"), path, trigger_interval
    ).awaitTermination()
    return daily_totals(Star.open(spark, path))
