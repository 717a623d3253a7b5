"""Retrying partially completed tasks, as after executor loss, neither drops nor duplicates rows."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.plans.star.model import TRIP_ID_COLUMNS
from farehouse.plans.star.store import add_delivery
from farehouse.plans.star.trip_ids import assign_trip_ids
from farehouse.sources.feather import read_feather, write_feather
from farehouse.sources.handoff_csv import (
    SINKS,
    read_handoff_records,
    sink_path,
    write_routed,
)
from farehouse.sources.tables import read_feeds, read_trips
from farehouse.sources.workspace import materialize_measured
from tests.support import assert_same_table, run_statement


def unreliable(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of each task that reads them after it emits partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("stopped by the test")
            yield batch

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_handoff_files_are_complete_after_retries(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir)
    write_routed(clean_feeds(*feeds), f"{tmp_path}/calm")
    write_routed(clean_feeds(*map(unreliable, feeds)), f"{tmp_path}/shaken")
    for sink in SINKS:
        baseline_df, retried_df = (
            read_handoff_records(spark, sink_path(f"{tmp_path}/{run}", sink))
            for run in ("calm", "shaken")
        )
        assert_same_table(retried_df, baseline_df)


def test_star_is_complete_with_unique_ids_after_retries(spark, awkward_dir, tmp_path):
    trips_df = unreliable(read_trips(spark, awkward_dir))
    expected = run_statement("labelled_trips", awkward_dir).drop_columns("nome_mese")
    assert_same_table(
        add_delivery(trips_df, str(tmp_path), "first").trips().drop(*TRIP_ID_COLUMNS),
        expected,
    )
    ids_df = (
        add_delivery(trips_df, str(tmp_path), "second", columnar=False)
        .fact()
        .select("id_corsa")
    )
    assert ids_df.count() == ids_df.distinct().count() == 2 * expected.num_rows


def test_trip_ids_have_no_gaps(spark, awkward_dir):
    numbered_df = assign_trip_ids(unreliable(read_trips(spark, awkward_dir)))
    assert_same_table(numbered_df, run_statement("trip_ids_reproducible", awkward_dir))


def test_partially_written_feather_files_are_never_read(spark, awkward_dir, tmp_path):
    trips_df = read_trips(spark, awkward_dir)
    write_feather(unreliable(trips_df), f"{tmp_path}/trips")
    assert_same_table(
        read_feather(spark, f"{tmp_path}/trips", trips_df.schema), trips_df
    )


def test_metrics_count_only_successful_task_attempts(spark):
    _, metrics = materialize_measured(
        unreliable(spark.range(1_000, numPartitions=2)), "numbers", rows=count("*")
    )
    assert metrics == {"rows": 1_000}
