"""Tests for the persisted star schema: table contents, keys and the integrity audit."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from farehouse import jobs
from farehouse.plans.star.audit import audit_star
from farehouse.plans.star.dimensions import (
    build_dimension,
    select_dimension_table,
    extract_members,
)
from farehouse.plans.star.model import (
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    FACT_SCHEMA,
    TAXI,
    TRIP_ID_COLUMNS,
    VENDOR,
    prepare_trips,
)
from farehouse.plans.star.store import Star, add_delivery, build_star, current_star
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize
from farehouse.statements import load_statement
from tests.made_up import make_dataframe, append_parquet_file, make_trip, write_tables
from tests.support import (
    assert_rows,
    assert_same_table,
    with_read_counter,
    collect_rows,
    run_sql,
    run_statement,
)


def assert_unique_ids(df, column: str) -> None:
    ids = [value for (value,) in collect_rows(df.select(column))]
    assert None not in ids and len(set(ids)) == len(ids)


def query_expected_members(dimension, data_dir: str):
    members_sql = load_statement("dimension_members")
    columns = ", ".join(dimension.columns)
    return run_sql(
        f"SELECT {columns} FROM ({members_sql}) WHERE dimension = '{dimension.name}'",
        data_dir,
    )


def test_star_contains_all_trips_and_dimension_members(spark, any_dir, tmp_path):
    trips_df = jobs.star_build(spark, any_dir, str(tmp_path))
    assert_same_table(
        trips_df.drop(*TRIP_ID_COLUMNS),
        run_statement("labelled_trips", any_dir).drop_columns("nome_mese"),
    )
    for column in TRIP_ID_COLUMNS:
        assert_unique_ids(trips_df, column)
    assert (
        spark.read.parquet(f"{tmp_path}/star/{FACT_TABLE}").drop("load").schema
        == FACT_SCHEMA
    )
    for dimension in DIMENSIONS:
        stored_df = spark.read.parquet(f"{tmp_path}/star/{dimension.name}")
        assert stored_df.schema == dimension.schema
        assert_same_table(
            stored_df.drop(dimension.id_column),
            query_expected_members(dimension, any_dir),
        )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimension_ids_are_unique_and_independent_of_row_order(
    spark, awkward_dir, tmp_path, dimension
):
    members_df = getattr(jobs, dimension.name)(spark, awkward_dir)
    assert_same_table(
        members_df.drop(dimension.id_column),
        query_expected_members(dimension, awkward_dir),
    )
    assert_unique_ids(members_df, dimension.id_column)
    assert_same_table(
        build_dimension(
            read_trips(spark, awkward_dir).repartition(7), dimension, str(tmp_path)
        ),
        members_df,
    )


def test_non_columnar_input_is_scanned_once_and_builds_same_star(
    spark, awkward_dir, tmp_path
):
    trips_df, rows_read = with_read_counter(read_trips(spark, awkward_dir))
    star = build_star(trips_df, str(tmp_path), columnar=False)
    expected_star = current_star(spark, awkward_dir)
    assert rows_read.value == expected_star.fact().count()
    for actual_df, expected_df in zip(
        star.tables().values(), expected_star.tables().values()
    ):
        assert_same_table(
            actual_df.drop(*TRIP_ID_COLUMNS), expected_df.drop(*TRIP_ID_COLUMNS)
        )


def test_all_dimension_members_are_extracted_in_one_scan(spark, awkward_dir):
    trips_df = read_trips(spark, awkward_dir)
    instrumented_df, rows_read = with_read_counter(trips_df)
    extract_members(prepare_trips(instrumented_df), DIMENSIONS).collect()
    assert rows_read.value == trips_df.count()


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize(
    "trips",
    [
        [],
        [
            {},
            {},
            make_trip(),
            make_trip(),
            make_trip(pu_zone=None, trip_type=None, do_zone=""),
        ],
    ],
)
def test_member_extraction_handles_null_keys_and_duplicates(spark, trips, match_nulls):
    prepared_df = prepare_trips(make_dataframe(spark, trips))
    members_df = materialize(
        extract_members(prepared_df, DIMENSIONS, match_nulls), "members"
    )
    for dimension in DIMENSIONS:
        eligible_df = (
            prepared_df
            if dimension.keeps_incomplete_keys or match_nulls
            else prepared_df.where(dimension.has_complete_key())
        )
        expected = set(collect_rows(eligible_df.select(*dimension.columns.values())))
        assert_rows(
            select_dimension_table(members_df, dimension).drop(dimension.id_column),
            *expected,
        )


def test_computed_foreign_keys_match_natural_key_join(spark, awkward_dir):
    star = current_star(spark, awkward_dir)
    joined_df = prepare_trips(read_trips(spark, awkward_dir))
    for dimension in DIMENSIONS:
        members_df = (
            star.dimension(dimension)
            .select(*dimension.key, dimension.id_column)
            .toDF(*dimension.key.values(), dimension.foreign_key)
        )
        joined_df = joined_df.join(members_df, list(dimension.key.values()), "left")
    fact_df = star.fact().drop(*TRIP_ID_COLUMNS)
    assert_same_table(fact_df, joined_df.select(*fact_df.columns))


def test_date_dimension_has_one_row_per_date_when_attributes_conflict(spark, tmp_path):
    rows = [
        make_trip(fiscalmonthnumber=10, dayname=None),
        make_trip(fiscalmonthnumber=9, fiscalmonthname="September"),
    ]
    members_df = build_dimension(make_dataframe(spark, rows), DATE, str(tmp_path))
    assert collect_rows(members_df) == [
        (date(2021, 3, 7), 7, 0, "Sunday", 9, "March", 1, 2021, 20210307)
    ]


def test_surrogate_key_collision_fails_build(spark, tmp_path):
    colliding_dimension = replace(TAXI, make_id=lambda *key: lit(7).cast("bigint"))
    with pytest.raises(Exception, match="Two members of dim_taxi have the id 7"):
        build_dimension(
            make_dataframe(spark, [make_trip(trip_type="1"), make_trip(trip_type="2")]),
            colliding_dimension,
            str(tmp_path),
        )


def test_rebuild_overwrites_all_previous_loads(spark, tmp_path):
    build_star(make_dataframe(spark, [make_trip(vendorid=1)]), str(tmp_path))
    add_delivery(make_dataframe(spark, [make_trip(vendorid=2)]), str(tmp_path), "more")
    star = build_star(make_dataframe(spark, [make_trip(vendorid=3)]), str(tmp_path))
    for df in (star.trips(), star.dimension(VENDOR)):
        assert collect_rows(df.select("vendor_code")) == [(3,)]


def test_shared_star_is_cached_until_input_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path, ready_trips=[make_trip()])
    initial_star = current_star(spark, data_dir)
    assert current_star(spark, data_dir) == initial_star
    append_parquet_file(data_dir, "ready_trips", [make_trip()])
    assert (
        initial_star.fact().count(),
        current_star(spark, data_dir).fact().count(),
    ) == (1, 2)


def test_reads_external_star_with_different_column_case_and_inferred_types(
    spark, tmp_path
):
    native_star = build_star(
        make_dataframe(
            spark, [make_trip(), make_trip(trip_type=None, passenger_count=3)]
        ),
        f"{tmp_path}/own",
    )
    for name, df in native_star.tables().items():
        int_casts = {
            c: col(c).cast("int")
            for c in df.columns
            if c in ("trip_type", "passenger_count", "anno")
        }
        df.withColumns(int_casts).toDF(*map(str.capitalize, df.columns)).write.parquet(
            f"{tmp_path}/other/{name}"
        )
    assert_same_table(
        Star.open(spark, f"{tmp_path}/other").trips(), native_star.trips()
    )


def test_audit_detects_key_violations_in_tables_without_a_journal(spark, tmp_path):
    valid_star = build_star(
        make_dataframe(spark, [make_trip(vendorid=code) for code in (1, 1, 2, None)]),
        f"{tmp_path}/sound",
    )
    vendors_df = valid_star.dimension(VENDOR).where("vendor_code = 2")
    tables = {
        FACT_TABLE: valid_star.fact(),
        **{dimension.name: valid_star.dimension(dimension) for dimension in DIMENSIONS},
    }
    for name, df in {**tables, VENDOR.name: vendors_df.union(vendors_df)}.items():
        df.write.parquet(f"{tmp_path}/broken/{name}")
    audit_df = audit_star(Star.open(spark, f"{tmp_path}/broken")).where(
        col("dimension") == VENDOR.name
    )
    assert collect_rows(audit_df) == [(VENDOR.name, 2, 0, 1, 1, 13.3, 2, 1)]
    with pytest.raises(ValueError, match="rebuild"):
        add_delivery(make_dataframe(spark, [make_trip()]), f"{tmp_path}/broken", "more")
