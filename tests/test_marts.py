"""Tests for mart exports, run reports, failure isolation and the resumable end-to-end warehouse load."""

from __future__ import annotations

import csv
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from farehouse import jobs
from farehouse.plans import warehouse
from farehouse.plans.marts import summaries
from farehouse.plans.marts.batch import run_marts, union_results
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS, Mean
from farehouse.plans.marts.scaling import measure_scaling
from farehouse.plans.marts.summaries import (
    query_from_summaries,
    write_missing_summaries,
)
from farehouse.plans.star.store import Star, add_delivery, build_star, current_star
from farehouse.sources.handoff_csv import read_handoff
from farehouse.sources.journal import Journal
from farehouse.sources.schemas import GREEN
from farehouse.sources.tables import read_trips
from tests.made_up import (
    make_feed_row,
    make_dataframe,
    append_parquet_file,
    make_trip,
    write_tables,
)
from tests.support import (
    assert_same_table,
    with_read_counter,
    get_file_mtimes,
    collect_rows,
    run_statement,
    stop_at,
)

BROKEN_MART = replace(MARTS[2], measures={"media_importo": Mean("no_such_column")})


def read_csv(path: Path) -> list[dict]:
    rows = []
    for file in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def read_run_report(folder: Path) -> dict[str, str]:
    return {row["mart"]: row["seconds"] for row in read_csv(folder / "run_report.csv")}


def test_left_marts_export_all_rows_sorted_nulls_first(spark, awkward_dir, tmp_path):
    results = collect_rows(jobs.marts_batch_left(spark, awkward_dir, str(tmp_path)))
    zones = sorted(
        zone for mart, zone, _ in results if mart == "DataMart_2" and zone is not None
    )
    assert [row["zone"] for row in read_csv(tmp_path / "DataMart_2")] == ["", *zones]
    assert [row["payment_type"] for row in read_csv(tmp_path / "DataMart_4")] == [
        "",
        "-4",
        "1",
        "2",
        "3",
        "4",
    ]
    assert [float(seconds) > 0 for seconds in read_run_report(tmp_path).values()] == [
        True
    ] * 5


def test_mart_6_export_is_sorted_by_month_name(spark, city_dir, tmp_path):
    mart_df = jobs.dm6_month_color_payment_zone(spark, city_dir, str(tmp_path))
    exported = read_csv(tmp_path / "DataMart_6")
    assert list(exported[0]) == mart_df.columns
    assert [row["nome_mese"] for row in exported] == sorted(
        row[0] or "" for row in collect_rows(mart_df)
    )


def test_one_failing_mart_does_not_stop_the_others(spark, tiny_dir, tmp_path):
    runs = run_marts(
        spark,
        partial(current_star, spark, tiny_dir),
        [MARTS[1], BROKEN_MART, MARTS[3]],
        str(tmp_path),
    )
    assert [seconds == "ERR" for seconds in read_run_report(tmp_path).values()] == [
        False,
        True,
        False,
    ]
    assert {mart for mart, _, _ in collect_rows(union_results(runs))} == {
        "DataMart_1",
        "DataMart_3",
    }


def test_all_marts_fail_when_star_schema_is_missing(spark, tmp_path):
    runs = run_marts(
        spark,
        partial(Star.open, spark, f"{tmp_path}/nowhere"),
        [MARTS[1], MARTS[2]],
        str(tmp_path),
    )
    assert read_run_report(tmp_path) == {"DataMart_1": "ERR", "DataMart_2": "ERR"}
    with pytest.raises(FileNotFoundError):
        union_results(runs)


def test_marts_batch_registers_star_schema_views(spark, tiny_dir):
    jobs.marts_batch(spark, tiny_dir)
    monthly_df = spark.sql(
        "SELECT nome_mese, count(*) AS numero_corse FROM fatt NATURAL JOIN dim_data GROUP BY ALL"
    )
    assert_same_table(monthly_df, run_statement("dm1_trips_per_month", tiny_dir))


def test_marts_from_summaries_match_marts_from_fact_table(spark, awkward_dir, tmp_path):
    star = build_star(read_trips(spark, awkward_dir), str(tmp_path))
    write_missing_summaries(star)
    for mart in (*MARTS.values(), *LEFT_MARTS.values()):
        assert_same_table(query_from_summaries(star, mart), mart.query(star))


def test_only_mart_6_reads_by_pickup_summary(spark, tmp_path):
    star = build_star(make_dataframe(spark, [make_trip()]), str(tmp_path))
    write_missing_summaries(star)
    input_files = {
        number: " ".join(query_from_summaries(star, mart).inputFiles())
        for number, mart in MARTS.items()
    }
    assert [
        number for number, files in input_files.items() if "/by_pickup/" in files
    ] == [6]


@pytest.mark.parametrize("copies", [0, 2])
def test_resumed_rollup_preserves_null_ids_null_amounts_and_duplicates(
    spark, tmp_path, copies
):
    null_columns = (
        "trip_date",
        "pu_zone",
        "trip_type",
        "payment_type",
        "total_amount",
        "durata_viaggio_minuti",
    )
    trips = [
        {},
        make_trip(payment_type="2", tip_amount=None),
        *(make_trip(**{name: None}) for name in null_columns),
    ]
    star = build_star(make_dataframe(spark, trips * copies), str(tmp_path))
    with stop_at(summaries, "write_tables", call=2):
        write_missing_summaries(star)
    mtimes_before = get_file_mtimes(tmp_path)
    write_missing_summaries(star)
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    for mart in (
        marts[number] for marts in (MARTS, LEFT_MARTS) for number in range(1, 5)
    ):
        assert_same_table(query_from_summaries(star, mart), mart.query(star))


def test_incremental_run_summarises_only_new_loads_and_reflects_dimension_updates(
    spark, tmp_path
):
    def get_trips_per_month(star: Star) -> list[tuple]:
        (run,) = run_marts(
            spark, lambda: star, [MARTS[1]], f"{tmp_path}/marts", incremental=True
        )
        return collect_rows(run.result())

    path = f"{tmp_path}/star"
    march_df, february_df, may_df = (
        make_dataframe(spark, [make_trip(fiscalmonthname=name)])
        for name in ("March", "February", "May")
    )
    assert get_trips_per_month(build_star(march_df, path)) == [("March", 1)]
    mtimes_before = get_file_mtimes(f"{path}/_loads")
    assert get_trips_per_month(
        add_delivery(february_df, path, "same day, other month name")
    ) == [("February", 2)]
    assert mtimes_before.items() < get_file_mtimes(f"{path}/_loads").items()
    assert get_trips_per_month(build_star(may_df, path)) == [("May", 1)]


def test_scaling_benchmark_reports_session_executors_and_cores(
    spark, tiny_dir, tmp_path
):
    results = collect_rows(jobs.mart_scaling_benchmark(spark, tiny_dir, str(tmp_path)))
    assert len(results) == 6 and all(
        seconds > 0 and status == "OK" for *_, seconds, status in results
    )
    assert [row["Workers"] for row in read_csv(tmp_path / "scaling_report.csv")] == [
        "1"
    ]
    cores = spark.sparkContext.defaultParallelism
    assert {row[:3] for row in results} == {(1, cores, cores)}


def test_scaling_report_has_one_row_per_worker_count(spark, tiny_dir, tmp_path):
    report_path = tmp_path / "scaling_report.csv"
    cores = spark.sparkContext.defaultParallelism
    # Seed the report with synthetic results from earlier runs.
    report_path.write_text(
        f"Workers,Cores,DataMart_3,Tasks\n4,8,0.2,8\n1,{cores},ERR,0\n2,4,0.4,4\n3,6,0.3,6\n"
    )
    measure_scaling(current_star(spark, tiny_dir), [MARTS[3]], str(tmp_path))
    current_run, *earlier_runs = (
        (row["Workers"], float(row["DataMart_3"])) for row in read_csv(report_path)
    )
    assert (
        current_run[0] == "1"
        and current_run[1] > 0
        and earlier_runs == [("2", 0.4), ("3", 0.3), ("4", 0.2)]
    )


def test_scaling_report_marks_a_failing_mart(spark, tiny_dir, tmp_path):
    measure_scaling(
        current_star(spark, tiny_dir), [BROKEN_MART, MARTS[3]], str(tmp_path)
    )
    (row,) = read_csv(tmp_path / "scaling_report.csv")
    assert row["DataMart_2"] == "ERR" and float(row["DataMart_3"]) > 0


def test_interrupted_load_reruns_only_incomplete_stages(spark, tiny_dir, tmp_path):
    run_load = partial(jobs.feeds_to_marts, spark, tiny_dir, str(tmp_path))
    with stop_at(Journal, "record", call=3):
        run_load()
    handoff_mtimes = get_file_mtimes(tmp_path / "handoff")
    with pytest.raises(FileNotFoundError):
        Star.open(spark, f"{tmp_path}/star")
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "star/_loads/000001/fatt_corsa_taxi/part-99999.parquet").write_text(
        "half a file"
    )

    assert_same_table(run_load(), run_statement("feeds_to_marts", tiny_dir))
    assert get_file_mtimes(tmp_path / "handoff") == handoff_mtimes
    assert all(read_csv(tmp_path / "marts" / mart.name) for mart in MARTS.values())
    completed_mtimes = get_file_mtimes(tmp_path)
    run_load()
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_load_parses_handoff_files_once(spark, tiny_dir, tmp_path, monkeypatch):
    counters = []

    def read_with_counter(*args):
        trips_df, counter = with_read_counter(read_handoff(*args))
        counters.append(counter)
        return trips_df

    monkeypatch.setattr(warehouse, "read_handoff", read_with_counter)
    jobs.feeds_to_marts(spark, tiny_dir, str(tmp_path))
    assert [counter.value for counter in counters] == [
        Star.open(spark, f"{tmp_path}/star").fact().count()
    ]


def test_new_input_triggers_full_reload(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", green_trips=[make_feed_row(GREEN)])
    assert (
        jobs.feeds_to_marts(spark, data_dir, f"{tmp_path}/out").first().numero_corse
        == 1
    )
    append_parquet_file(data_dir, "green_trips", [make_feed_row(GREEN)])
    assert (
        jobs.feeds_to_marts(spark, data_dir, f"{tmp_path}/out").first().numero_corse
        == 2
    )
