"""Tests that incremental loads apply exactly once, rewrite only affected data, and recover from a crash at any step."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from itertools import product
from unittest import mock

import pyarrow.parquet as pq
import pytest

from farehouse import jobs
from farehouse.plans.incremental.deliveries import MIDYEAR_CUTOFF, split_deliveries
from farehouse.plans.incremental.month_reload import (
    reload_months,
    open_monthly_trips_table,
)
from farehouse.plans.incremental.restatements import (
    open_current_trips_table,
    upsert_trips,
)
from farehouse.plans.star.model import (
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    TRIP_ID_COLUMNS,
    VENDOR,
)
from farehouse.plans.star.store import ParquetStar, Star, add_delivery, current_star
from farehouse.plans.star.upkeep import (
    compact_star,
    list_deliveries,
    roll_back,
    withdraw_delivery,
)
from farehouse.session import run_concurrently
from farehouse.sources import stores
from farehouse.sources.files import Folder
from farehouse.sources.journal import Journal
from farehouse.sources.tables import read_trips
from tests.made_up import make_dataframe, append_parquet_file, make_trip, write_tables
from tests.support import (
    assert_same_table,
    get_file_mtimes,
    collect_rows,
    run_statement,
    stop_at,
)
from tests.test_statements import STATEMENTS


def test_incremental_star_load_matches_full_build(spark, awkward_dir, tmp_path):
    (first_name, first_df), (second_name, second_df) = split_deliveries(
        read_trips(spark, awkward_dir), MIDYEAR_CUTOFF
    ).items()
    initial_star = add_delivery(first_df, str(tmp_path), first_name)
    initial_fact_mtimes = get_file_mtimes(tmp_path / FACT_TABLE)
    with stop_at(Journal, "record"):
        add_delivery(second_df, str(tmp_path), second_name)
    assert Star.open(spark, str(tmp_path)) == initial_star

    incremental_star = add_delivery(second_df, str(tmp_path), second_name)
    full_star = current_star(spark, awkward_dir)
    mtimes = get_file_mtimes(tmp_path)
    assert initial_fact_mtimes.items() < get_file_mtimes(tmp_path / FACT_TABLE).items()
    assert_same_table(
        incremental_star.fact().drop(*TRIP_ID_COLUMNS),
        full_star.fact().drop(*TRIP_ID_COLUMNS),
    )
    for dimension in DIMENSIONS:
        assert_same_table(
            incremental_star.dimension(dimension), full_star.dimension(dimension)
        )
    for column in TRIP_ID_COLUMNS:
        assert (
            incremental_star.fact().select(column).distinct().count()
            == full_star.fact().count()
        )

    add_delivery(second_df, str(tmp_path), second_name)
    assert get_file_mtimes(tmp_path) == mtimes


def test_delivery_updates_date_attributes_and_preserves_dimension_key(spark, tmp_path):
    months = [
        collect_rows(
            add_delivery(
                make_dataframe(spark, [make_trip(fiscalmonthname=name)]),
                str(tmp_path),
                name,
            )
            .dimension(DATE)
            .select("id_data", "nome_mese")
        )
        for name in ("March", "February", "May")
    ]
    assert months == [
        [(20210307, "March")],
        [(20210307, "February")],
        [(20210307, "February")],
    ]


def test_compaction_preserves_rows_ids_and_delivery_history(spark, tmp_path):
    path = str(tmp_path)
    days = [date(2021, 3, 9), None, date(2021, 3, 1)]
    for name in ("a", "b"):
        original_star = add_delivery(
            make_dataframe(
                spark, [make_trip(trip_date=day, taxicolor=name) for day in days]
            ),
            path,
            name,
        )
    with stop_at(Journal, "record"):
        compact_star(spark, path)
    assert Star.open(spark, path) == original_star

    compacted_star = compact_star(spark, path)
    assert (
        len(compacted_star.loads) == 1 and compact_star(spark, path) == compacted_star
    )
    assert_same_table(compacted_star.trips(), original_star.trips())
    assert [
        date_key
        for (date_key,) in collect_rows(compacted_star.fact().select("id_data"))
    ] == [None] * 2 + [20210301] * 2 + [20210309] * 2
    assert (
        add_delivery(make_dataframe(spark, [make_trip()]), path, "a") == compacted_star
    )
    assert (
        add_delivery(make_dataframe(spark, [make_trip()]), path, "c")
        .fact()
        .select("id_corsa")
        .distinct()
        .count()
        == 7
    )


def deliver_vendors(spark, path: str, *codes: int) -> Star:
    """Load one single-trip delivery per vendor code, using the code as the delivery name."""
    return [
        add_delivery(make_dataframe(spark, [make_trip(vendorid=code)]), path, str(code))
        for code in codes
    ][-1]


def get_vendor_codes(star: Star) -> list[int]:
    """Return the fact rows' sorted vendor codes, asserting that they match the vendor dimension."""
    codes = sorted(
        collect_rows(star.label(star.fact(), VENDOR, code="vendor_code").select("code"))
    )
    assert codes == sorted(collect_rows(star.dimension(VENDOR).select("vendor_code")))
    return [code for (code,) in codes]


def test_second_compaction_rewrites_only_new_deliveries(spark, tmp_path):
    path = str(tmp_path)
    deliver_vendors(spark, path, 1, 2)
    (first_load,) = compact_star(spark, path).loads
    fact_mtimes = get_file_mtimes(tmp_path / FACT_TABLE)
    deliver_vendors(spark, path, 3, 4)
    star = compact_star(spark, path)
    assert (
        len(star.loads) == 2
        and star.loads[0] == first_load
        and fact_mtimes.items() < get_file_mtimes(tmp_path / FACT_TABLE).items()
    )
    assert get_vendor_codes(star) == [1, 2, 3, 4]
    assert get_vendor_codes(Star.open(spark, path, as_of="3")) == [1, 2, 3]
    assert list_deliveries(spark, path) == ["1", "2", "3", "4"]


def test_rollback_reverts_delivery_and_allows_reload(spark, tmp_path):
    path = str(tmp_path)
    pre_rollback_star = deliver_vendors(spark, path, 1, 2)
    compact_star(spark, path)
    with pytest.raises(ValueError, match="not in the journal"):
        roll_back(spark, path, "never sent")
    assert get_vendor_codes(roll_back(spark, path, "1")) == [1]
    assert get_vendor_codes(
        add_delivery(make_dataframe(spark, [make_trip(vendorid=20)]), path, "2")
    ) == [1, 20]
    assert get_vendor_codes(pre_rollback_star) == [1, 2] and get_vendor_codes(
        ParquetStar(spark, path)
    ) == [1, 20]


def test_parquet_readers_see_each_load_once_after_crash_between_renames(
    spark, tmp_path
):
    path = str(tmp_path)
    deliver_vendors(spark, path, 1)
    for code, failing_call in ((2, 2), (3, 17)):
        with stop_at(Folder, "move", failing_call):
            deliver_vendors(spark, path, code)
        assert get_vendor_codes(Star.open(spark, path)) == list(range(1, code + 1))
        deliver_vendors(spark, path, code)
        assert get_vendor_codes(ParquetStar(spark, path)) == list(range(1, code + 1))
    assert [
        pq.read_table(tmp_path / name).num_rows
        for name in (FACT_TABLE, VENDOR.name, DATE.name)
    ] == [3, 3, 1]


def test_withdrawing_delivery_reverts_only_its_facts_and_dimension_changes(
    spark, tmp_path
):
    path = str(tmp_path)
    deliver_vendors(spark, path, 1)
    add_delivery(
        make_dataframe(spark, [make_trip(vendorid=2, fiscalmonthname="February")]),
        path,
        "2",
    )
    deliver_vendors(spark, path, 3)
    fact_mtimes = get_file_mtimes(tmp_path / FACT_TABLE)
    for target, method in ((Journal, "record"), (Folder, "move")):
        with stop_at(target, method):
            withdraw_delivery(spark, path, "2")
    star = withdraw_delivery(spark, path, "2")
    assert withdraw_delivery(spark, path, "2") == star and get_vendor_codes(
        ParquetStar(spark, path)
    ) == [1, 3]
    assert collect_rows(star.dimension(DATE, ["nome_mese"])) == [("March",)]
    assert get_file_mtimes(tmp_path / FACT_TABLE).items() < fact_mtimes.items()
    assert get_vendor_codes(
        add_delivery(make_dataframe(spark, [make_trip(vendorid=20)]), path, "2")
    ) == [1, 3, 20]
    with pytest.raises(ValueError, match="never held"):
        withdraw_delivery(spark, path, "never sent")


def test_all_deliveries_can_be_withdrawn_after_compaction(spark, tmp_path):
    path = str(tmp_path)
    deliver_vendors(spark, path, 1, 2)
    compact_star(spark, path)
    assert (
        get_vendor_codes(withdraw_delivery(spark, path, "1"))
        == get_vendor_codes(ParquetStar(spark, path))
        == [2]
    )
    assert (
        get_vendor_codes(withdraw_delivery(spark, path, "2"))
        == get_vendor_codes(ParquetStar(spark, path))
        == []
    )


def test_reruns_load_new_files_once_despite_changed_cutoff(spark, tmp_path):
    march_trip, august_trip, october_trip = (
        make_trip(vendorid=n, received_at=datetime(2022, n, 1)) for n in (3, 8, 10)
    )
    cutoff_kwargs = {"cutoff": date(2022, 9, 1)}
    cutoff_list_kwargs = {"cutoffs": [date(2022, 9, 1)]}
    cases = {
        **dict.fromkeys(
            ["star_incremental_load", "fact_month_reload", "trip_restatement_upsert"],
            cutoff_kwargs,
        ),
        **dict.fromkeys(
            [
                "mart_incremental_refresh",
                "star_compaction",
                "marts_after_each_delivery",
            ],
            cutoff_list_kwargs,
        ),
    }

    def check_rerun(job_name: str, job_kwargs: dict) -> None:
        data_dir = write_tables(
            tmp_path / job_name, ready_trips=[march_trip, august_trip]
        )
        run_job = partial(getattr(jobs, job_name), spark, data_dir, f"{data_dir}/out")
        run_job()
        append_parquet_file(
            data_dir, "ready_trips", [{**march_trip, "vendorid": 4}, october_trip]
        )
        run_job(**job_kwargs)
        assert_same_table(run_job(), run_statement(STATEMENTS[job_name], data_dir))

    run_concurrently(spark, (partial(check_rerun, *case) for case in cases.items()))


def test_run_interrupted_between_deliveries_resumes_with_different_cutoffs(
    spark, awkward_dir, tmp_path
):
    with stop_at(Journal, "record", call=2):
        jobs.mart_incremental_refresh(
            spark, awkward_dir, str(tmp_path), [MIDYEAR_CUTOFF]
        )
    result_df = jobs.mart_incremental_refresh(
        spark, awkward_dir, str(tmp_path), [date(2022, 6, 15), date(2022, 7, 15)]
    )
    assert_same_table(result_df, run_statement("mart_incremental_refresh", awkward_dir))


def test_revision_report_raises_on_missing_snapshot_or_inconsistent_store(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        ready_trips=[make_trip(), make_trip(received_at=datetime(2022, 8, 1))],
    )
    run_report = partial(jobs.mart_revision_report, spark, data_dir, f"{tmp_path}/out")
    assert_same_table(run_report().toArrow(), run_report())
    with pytest.raises(ValueError, match="never held just"):
        run_report(date(2022, 9, 1))
    append_parquet_file(data_dir, "ready_trips", [make_trip()])
    with pytest.raises(ValueError, match="never held just"):
        run_report()
    (tmp_path / "in" / "ready_trips.parquet" / "1.parquet").touch()
    with pytest.raises(ValueError, match="changed or removed"):
        run_report()
    jobs.star_build(spark, data_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="may overlap"):
        run_report()


def test_reload_skips_unaffected_partitions_and_recovers_from_interrupted_swap(
    spark, tmp_path
):
    table = open_monthly_trips_table(spark, str(tmp_path))
    initial_df = make_dataframe(
        spark,
        [
            make_trip(trip_date=day)
            for day in (date(2021, 1, 5), date(2021, 2, 5), None)
        ],
    )
    reload_months(table, initial_df, "one")
    january_mtimes = get_file_mtimes(tmp_path / "current" / "trip_month=2021-01-01")
    late_df = make_dataframe(
        spark,
        [
            make_trip(trip_date=day)
            for day in (date(2021, 2, 9), date(2021, 3, 1), None)
        ],
    )
    with mock.patch.object(
        stores, "_write_partitions", wraps=stores._write_partitions
    ) as write_spy:
        # Simulate a crash after the old February partition has been moved out.
        with stop_at(Folder, "move", call=2):
            reload_months(table, late_df, "two")
        reload_months(table, late_df, "two")
    assert write_spy.call_count == 1
    counts = dict(collect_rows(table.read().groupBy("trip_month").count()))
    assert counts == {
        date(2021, 1, 1): 1,
        date(2021, 2, 1): 2,
        date(2021, 3, 1): 1,
        None: 2,
    }
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "current" / "trip_month=2021-01-01")
        == january_mtimes
    )


def test_restatement_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    table = open_current_trips_table(spark, str(tmp_path))
    first_df, second_df = split_deliveries(
        read_trips(spark, awkward_dir), MIDYEAR_CUTOFF
    ).values()
    for name, delivery_df in (("a", second_df), ("b", first_df), ("c", first_df)):
        upsert_trips(table, delivery_df, name)
    assert_same_table(
        table.read().drop("trip_month"),
        run_statement("trip_restatement_upsert", awkward_dir),
    )


@pytest.mark.parametrize(
    ("name", "call"),
    [
        *product(["fact_month_reload"], [1, 2]),
        *product(["mart_incremental_refresh"], [1, 2, 3]),
    ],
)
def test_interrupted_or_repeated_run_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name, call
):
    job = getattr(jobs, name)
    with stop_at(Journal, "record", call):
        job(spark, awkward_dir, str(tmp_path))
    job(spark, awkward_dir, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path)
    assert_same_table(
        job(spark, awkward_dir, str(tmp_path)), run_statement(name, awkward_dir)
    )
    assert get_file_mtimes(tmp_path) == mtimes


def test_journal_preserves_special_characters_and_clears_on_restart(spark, tmp_path):
    name = "drop 7/8+9: 100% é"
    Journal(spark, str(tmp_path)).record(name, "a+b")
    assert Journal(spark, str(tmp_path)).entries == [(0, name, "a+b")]
    Journal(spark, str(tmp_path)).restart()
    assert name not in Journal(spark, str(tmp_path))
