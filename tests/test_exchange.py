"""Tests for Feather import and export."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyarrow import dataset, feather
from pyspark.sql.functions import spark_partition_id

from farehouse.plans.marts.definitions import LEFT_MARTS
from farehouse.plans.star.exchange import (
    FeatherStar,
    export_star,
    export_feather_marts,
    import_star,
    build_ingestion_overview,
)
from farehouse.plans.star.store import current_star
from farehouse.sources.feather import read_feather, write_feather
from farehouse.sources.schemas import BIGINT, TEXT, build_schema
from farehouse.sources.tables import read_trips
from tests.support import assert_same_table, collect_rows, run_statement


def test_edge_case_trips_round_trip_and_are_readable_by_pyarrow(
    spark, awkward_dir, tmp_path
):
    trips_df = read_trips(spark, awkward_dir)
    path = f"{tmp_path}/with space"
    write_feather(trips_df, path)
    assert_same_table(read_feather(spark, path, trips_df.schema), trips_df)
    assert_same_table(dataset.dataset(path, format="feather").to_table(), trips_df)
    with pytest.raises(FileExistsError):
        write_feather(trips_df, path)


def test_large_file_is_split_into_partitions_and_cast_to_schema(spark, tmp_path):
    numbers = pa.array(range(10_000), pa.int32())
    table = pa.table(
        {"unused": numbers, "Label": numbers.cast(pa.large_string()), "NUMBER": numbers}
    )
    feather.write_feather(table, tmp_path / "one.feather", chunksize=500)
    df = read_feather(
        spark,
        f"{tmp_path}/one.feather",
        build_schema(number=BIGINT, label=TEXT),
        bytes_per_task=30_000,
    )
    assert sorted(collect_rows(df)) == [
        (number, str(number)) for number in range(10_000)
    ]
    assert df.select(spark_partition_id()).distinct().count() > 2


def test_star_export_and_import_preserve_query_results(spark, awkward_dir, tmp_path):
    star = current_star(spark, awkward_dir)
    export_star(star, f"{tmp_path}/feather")
    imported_star = import_star(spark, f"{tmp_path}/feather", f"{tmp_path}/star")
    assert_same_table(imported_star.trips(), star.trips())
    assert_same_table(
        LEFT_MARTS[6].query(imported_star),
        run_statement("dm6_month_color_payment_zone_left", awkward_dir),
    )
    with pytest.raises(FileExistsError):
        import_star(spark, f"{tmp_path}/feather", f"{tmp_path}/star")


@pytest.mark.parametrize(
    ("zone_id", "month", "borough"),
    [("FK_zona", "nome_mese", None), ("id_zona", "FiscalMonthName", "North")],
)
def test_builds_supported_marts_from_partial_external_star(
    spark, tmp_path, zone_id, month, borough
):
    tables = {
        "fatt_corsa_taxi": {
            **dict.fromkeys(
                ["id_data", "id_taxi", f"{zone_id}_dropoff"],
                pa.array([7, 7, 7], pa.int32()),
            ),
            "id_pagamento": [7.0, 7.0, 7.0],
            f"{zone_id}_pickup": [7, None, 7],
            "durata_viaggio_minuti": ["2.5", "1.5", "0"],
            "Total_amount": [10, 20, 99],
            "Tip_amount": pa.array([1, 2, 99], pa.float32()),
        },
        "dim_data": {"id_data": [7], month: ["May"]},
        "dim_zona_pickup": {
            "id_zona_pickup": [7],
            "zone": pa.array(["Harbour"]).dictionary_encode(),
        },
        "dim_taxi": {"id_taxi": [7], "taxi_color": ["Green"]},
        "dim_pagamento": {"id_pagamento": [7], "payment_type": [1]},
        **(
            {"dim_zona_dropoff": {"id_zona_dropoff": [7], "borough": [borough]}}
            if borough
            else {}
        ),
    }
    for name, columns in tables.items():
        feather.write_feather(pa.table(columns), tmp_path / f"{name}.feather")
    runs = export_feather_marts(spark, str(tmp_path), f"{tmp_path}/marts")
    assert [None if run.error else collect_rows(run.rows) for run in runs[:5]] == [
        [("May", 2)],
        [(None, 20.0), ("Harbour", 10.0)],
        [("Green", 2.0)],
        [(1, 1.5)],
        [("North", 2)] if borough else None,
    ]
    assert not runs[5].error and (
        "ERR" in (tmp_path / "marts" / "run_report.csv").read_text()
    ) == (borough is None)
    assert set(
        collect_rows(build_ingestion_overview(FeatherStar(spark, str(tmp_path))))
    ) == {
        ("May", "Green", "1", "Harbour", borough, 1, 10.0),
        ("May", "Green", "1", None, borough, 1, 20.0),
    }
