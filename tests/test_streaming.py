"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from farehouse import jobs
from farehouse.sources.schemas import YELLOW
from farehouse.sources.stores import BatchTable
from farehouse.sources.tables import stream_table
from farehouse.streaming import duplicates
from farehouse.streaming.busy_spells import read_busy_sessions, start_sessionization
from tests.made_up import (
    make_edge_case_tables,
    make_feed_row,
    make_dataframe,
    append_parquet_file,
    make_trip,
    write_tables,
)
from tests.support import (
    assert_rows,
    assert_same_table,
    get_file_mtimes,
    collect_rows,
    run_statement,
)
from tests.test_statements import STATEMENTS

TRIP_TABLES = ("green_trips", "yellow_trips", "ready_trips")


def crash_after_output():
    """Patch foreachBatch to fail after a micro-batch writes its output but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_and_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_stream_matches_batch_after_out_of_order_arrivals_and_crash(
    spark, awkward_dir, tmp_path, name
):
    tables = make_edge_case_tables()
    job = getattr(jobs, name)
    data_dir = f"{tmp_path}/in"
    append_parquet_file(data_dir, "taxi_zones", tables["taxi_zones"])
    for table in TRIP_TABLES:
        random.Random(1).shuffle(tables[table])

    def append_and_run(chunk_index: int):
        for table in TRIP_TABLES:
            append_parquet_file(data_dir, table, tables[table][chunk_index::3])
        return job(spark, data_dir, f"{tmp_path}/out")

    append_and_run(0)
    with crash_after_output(), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        append_and_run(1)
    assert_same_table(append_and_run(2), run_statement(STATEMENTS[name], awkward_dir))


@pytest.mark.parametrize(
    "name", ["zone_demand", "zone_busy_spells", "duplicate_removal", "refund_matching"]
)
def test_late_row_touches_only_its_date_partition_and_uses_no_state_store(
    spark, tmp_path, name
):
    job = getattr(jobs, f"stream_{name}")
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"

    def append_and_run(*rows: dict) -> None:
        append_parquet_file(data_dir, "ready_trips", [make_trip(**row) for row in rows])
        append_parquet_file(
            data_dir, "yellow_trips", [make_feed_row(YELLOW, **row) for row in rows]
        )
        job(spark, data_dir, str(output_dir))

    append_and_run(
        {},
        {"trip_date": date(2021, 3, 8)},
        {"trip_date": date(2021, 3, 8), "total_amount": -13.3},
    )
    other_partition_files = {
        file: file.read_bytes()
        for file in output_dir.glob("**/trip_date=2021-03-08/**/*.parquet")
    }
    # Corrupt the files so that any read of this partition fails.
    for file in other_partition_files:
        file.write_text("not Parquet")
    mtimes_before = get_file_mtimes(output_dir)
    append_and_run({"total_amount": -13.3, "received_at": datetime(2021, 4, 1)})
    assert other_partition_files and not any(
        "03-08" in file
        for file, _ in mtimes_before.items() ^ get_file_mtimes(output_dir).items()
    )
    for file, content in other_partition_files.items():
        file.write_bytes(content)
    assert_same_table(
        job(spark, data_dir, str(output_dir)), run_statement(f"stream_{name}", data_dir)
    )
    assert not list(output_dir.glob("*/_progress/state"))


def test_deduplication_shuffles_full_records_once(spark, tmp_path, capsys):
    append_parquet_file(
        tmp_path,
        "yellow_trips",
        [make_feed_row(YELLOW, trip_date=date(2021, 3, day)) for day in (7, 7, 8)],
    )
    with mock.patch.object(
        BatchTable, "append", lambda table, df, batch_id: df.explain()
    ):
        jobs.stream_duplicate_removal(spark, str(tmp_path))
    assert len(re.findall(r"\bExchange", capsys.readouterr().out)) == 1


def test_deduplication_bounds_partition_size_for_skewed_dates_and_records(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_new_records = duplicates._new_records

    def new_records_spy(df):
        partition_sizes.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_new_records(df)

    monkeypatch.setattr(duplicates, "RECORDS_PER_TASK", 100)
    monkeypatch.setattr(duplicates, "_new_records", new_records_spy)
    append_parquet_file(
        tmp_path,
        "yellow_trips",
        [make_feed_row(YELLOW, vendorid=n) for n in [*range(1_000), *[0] * 500]],
    )
    assert_rows(
        jobs.stream_duplicate_removal(spark, str(tmp_path)).select("trips"), (1_000,)
    )
    assert max(partition_sizes) <= 100


@pytest.mark.parametrize("records_per_task", [3, 1_000])
def test_edge_case_records_are_deduplicated_across_batches(
    spark, tmp_path, monkeypatch, records_per_task
):
    monkeypatch.setattr(duplicates, "RECORDS_PER_TASK", records_per_task)
    # The last two records differ, but their hashes collide because hashing skips nulls.
    overrides = [
        {"trip_date": None},
        {"extra": math.nan},
        {"extra": 0.0},
        {"extra": None},
        {"mta_tax": None},
    ]
    edge_case_rows = [
        {},
        *(make_feed_row(YELLOW, **override) for override in overrides),
    ]
    late_row = make_feed_row(YELLOW, trip_date=None, taxicolor="green ")
    for rows in (
        [],
        [make_feed_row(YELLOW, extra=-0.0), *edge_case_rows[:3] * 4, edge_case_rows[4]],
        [*edge_case_rows * 2, late_row],
    ):
        append_parquet_file(tmp_path, "yellow_trips", rows)
        jobs.stream_duplicate_removal(spark, str(tmp_path), f"{tmp_path}/out")
    stored_df = (
        duplicates.deduplicated_trips_table(
            spark, f"{tmp_path}/out/distinct_yellow_trips", YELLOW
        )
        .read()
        .drop("row_hash")
    )
    assert_same_table(
        stored_df,
        make_dataframe(spark, [*edge_case_rows, late_row], "yellow_trips").drop(
            "received_at"
        ),
    )
    assert "-0.0" not in repr(collect_rows(stored_df))


def test_stream_rejects_star_rebuilt_by_another_job(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ready_trips=[make_trip()])
    output_dir = f"{tmp_path}/out"
    jobs.stream_star_load(spark, data_dir, output_dir)
    append_parquet_file(data_dir, "ready_trips", [make_trip()])
    rebuilt_df = jobs.star_build(spark, data_dir, output_dir)
    with pytest.raises(ValueError, match="another job"):
        jobs.stream_star_load(spark, data_dir, output_dir)
    assert rebuilt_df.count() == 2


def test_late_pickup_merges_two_sessions_in_running_query(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "ready_trips",
        [make_trip(time_pu="08:00:00"), make_trip(time_pu="08:10:00")],
    )
    query = start_sessionization(
        stream_table(spark, str(tmp_path), "ready_trips"),
        f"{tmp_path}/out",
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_rows(
            read_busy_sessions(spark, f"{tmp_path}/out").select("trips")
        ) == [(1,), (1,)]
        append_parquet_file(tmp_path, "ready_trips", [make_trip(time_pu="08:00:01")])
        query.processAllAvailable()
    finally:
        query.stop()
    merged_session = (1, datetime(2021, 3, 7, 8), datetime(2021, 3, 7, 8, 10), 3)
    assert collect_rows(read_busy_sessions(spark, f"{tmp_path}/out")) == [
        merged_session
    ]


def test_refund_matches_late_arriving_charge_within_lookback_window(spark, tmp_path):
    refunded_at = datetime(2021, 4, 20, 4)
    epsilon = timedelta(microseconds=1)
    charge_ages = {
        1: timedelta(0),
        2: timedelta(days=30),
        3: timedelta(days=30) + epsilon,
        4: -epsilon,
    }

    def run_refund_matching() -> dict:
        refunds_df = jobs.stream_refund_matching(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return dict(collect_rows(refunds_df.select("vendorid", "charge_received_at")))

    append_parquet_file(
        tmp_path,
        "ready_trips",
        [
            make_trip(vendorid=n, total_amount=-13.3, received_at=refunded_at)
            for n in charge_ages
        ],
    )
    assert run_refund_matching() == dict.fromkeys(charge_ages)
    append_parquet_file(
        tmp_path,
        "ready_trips",
        [
            make_trip(vendorid=n, received_at=refunded_at - age)
            for n, age in charge_ages.items()
        ],
    )
    assert run_refund_matching() == {
        1: refunded_at,
        2: refunded_at - charge_ages[2],
        3: None,
        4: None,
    }
