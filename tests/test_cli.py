"""End-to-end CLI tests, from CSV ingestion to SQL queries on the stored star schema."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from farehouse import jobs
from farehouse.cli import main
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    collect_rows,
    run_sql,
    run_statement,
)


def write_feed_files(data_dir: str, feed: str, folder: Path) -> str:
    """Rebuild a feed's source CSV files from its table of raw lines."""
    folder.mkdir()
    query = f"SELECT file_name, list(raw_line ORDER BY line_no) FROM {feed}_lines GROUP BY file_name"
    for name, lines in collect_rows(run_sql(query, data_dir)):
        (folder / Path(name).name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return str(folder)


def test_loads_csv_files_and_queries_star_schema(spark, tiny_dir, tmp_path):
    green_dir, yellow_dir = (
        write_feed_files(tiny_dir, feed, tmp_path / feed)
        for feed in ("green", "yellow")
    )
    load_args = ["load", green_dir, yellow_dir, f"{tmp_path}/warehouse"]
    main([*load_args, "--save", f"{tmp_path}/mart"])
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/mart"),
        run_statement("feed_lines_to_marts", tiny_dir),
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/warehouse/quarantine")
    columns = ["feed", "line_no", "reason", "raw_line"]
    assert_same_table(
        quarantine_df.select(*columns),
        run_statement("csv_quarantine", tiny_dir).select(columns),
    )

    mtimes = get_file_mtimes(tmp_path / "warehouse")
    main(load_args)
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes

    query = "SELECT count(*) FROM fatt f JOIN dim_tempo_pickup t USING (id_tempo_pickup) WHERE t.fascia_pu = 'Sera'"
    main(["sql", f"{tmp_path}/warehouse/star", query, "--save", f"{tmp_path}/answer"])
    assert spark.read.parquet(f"{tmp_path}/answer").first()[0] > 0


def test_pipeline_stages_run_individually(spark, tiny_dir, tmp_path, capsys):
    green_dir, yellow_dir = (
        write_feed_files(tiny_dir, feed, tmp_path / feed)
        for feed in ("green", "yellow")
    )
    star_path = f"{tmp_path}/star"
    main(["clean", green_dir, yellow_dir, str(tmp_path)])
    main(["build-star", f"{tmp_path}/handoff/sink=clean", star_path])
    main(
        [
            "add-delivery",
            f"{tmp_path}/handoff/sink=reject",
            star_path,
            "rejects by mistake",
        ]
    )
    capsys.readouterr()
    main(["deliveries", star_path])
    assert capsys.readouterr().out.splitlines() == ["full build", "rejects by mistake"]

    main(["roll-back", star_path, "full build"])
    main(["audit", star_path, "--save", f"{tmp_path}/audit"])
    clean_count = (
        run_statement("etl_csv_files", tiny_dir)["sink"].to_pylist().count("clean")
    )
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert set(collect_rows(audit_df.selectExpr("matched_trips + null_key_trips"))) == {
        (clean_count,)
    }

    main(["marts", star_path, f"{tmp_path}/marts", "--only", "6"])
    mart_df = spark.read.parquet(f"{tmp_path}/marts/tables/DataMart_6")
    assert_same_table(mart_df, run_statement("feed_lines_to_marts", tiny_dir))


def test_marts_command_exits_nonzero_on_failure(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "marts",
                f"{tmp_path}/no_star",
                str(tmp_path),
                "--left",
                "--only",
                "2",
                "1",
            ]
        )
    assert capsys.readouterr().out.splitlines() == ["DataMart_1 ERR", "DataMart_2 ERR"]


def test_save_does_not_overwrite_existing_path(spark, tiny_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["run", "vendor_scorecard", tiny_dir, "--save", str(tmp_path)])
    assert (tmp_path / "notes.txt").exists()


def test_run_writes_job_output_and_prints_result(spark, tiny_dir, tmp_path, capsys):
    main(["run", "dim_pagamento", tiny_dir, "--output", str(tmp_path)])
    assert "id_pagamento" in capsys.readouterr().out
    assert get_file_mtimes(tmp_path / "dim_pagamento")


def test_cutoff_is_passed_to_job(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "zone_demand_forecast",
            tiny_dir,
            "--cutoff",
            "2022-03-07",
            "--save",
            f"{tmp_path}/forecast",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/forecast").selectExpr("min(forecast_date)")
    ) == [(date(2022, 3, 7),)]


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == jobs.__all__


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["trip_cube", "data", "--output", "out"],
        ["trip_cube", "data", "--conf", "no-value"],
        ["trip_cube", "data", "--cutoff", "2022-01-01"],
        ["stream_star_load", "data", "--every", "1 minute"],
        [
            "fact_month_reload",
            "data",
            "--cutoff",
            "2022-01-01",
            "--cutoff",
            "2022-02-01",
        ],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
