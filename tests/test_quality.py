"""Test each audit and repair job on a few deliberately invalid synthetic rows against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from farehouse.plans.incremental.corrections import (
    to_change_records,
    diff_rows,
    summarise_changes,
)
from farehouse.plans.repaired import load_repaired_warehouse
from farehouse.sources.schemas import GREEN, YELLOW
from tests.made_up import make_feed_row, make_dataframe, make_trip, make_zone
from tests.support import assert_rows

DAY = date(2021, 3, 7)
MARCH = date(2021, 3, 1)
LATER = datetime(2021, 5, 1)


def test_fare_mismatch_tolerates_one_cent_difference(run_job):
    trips = (
        make_trip(total_amount=total) for total in (13.31, 13.32, 13.0, math.nan, None)
    )
    assert_rows(run_job("fare_total_mismatch", *trips), (2, MARCH, 5, 3, 2, 0.32))


def test_refund_netting_matches_each_charge_at_most_once(run_job):
    trips = (
        make_trip(vendorid=None, total_amount=total)
        for total in (5.0, -5.0, -5.0, -5.01, 7.0, -math.inf)
    )
    netted_df = run_job("refund_netting", *trips).select(
        "amount", "refunds", "charges", "matched", "unmatched_refunds"
    )
    assert_rows(netted_df, (5.0, 2, 1, 1, 1), (5.01, 1, 0, 0, 1))


def test_revenue_splits_into_current_superseded_and_refunded(run_job):
    trips = (
        make_trip(total_amount=9.0),
        make_trip(total_amount=9.0),
        make_trip(total_amount=7.0, received_at=LATER),
    )
    reconciled_df = run_job(
        "revenue_reconciliation",
        *trips,
        make_trip(total_amount=-2.0),
        make_trip(total_amount=None),
    )
    assert_rows(reconciled_df, (MARCH, 4, 1, 2, 1, 23.0, 7.0, 18.0, -2.0))


def test_deduplication_is_null_safe_nan_safe_and_whitespace_sensitive(run_job):
    missing_values = {"extra": math.nan, "vendorid": None}
    trips = (
        make_trip(**missing_values, received_at=LATER),
        make_trip(**missing_values),
        make_trip(**missing_values, pu_zone="Harbour ", received_at=LATER),
    )
    deduplicated_df = run_job("duplicate_trip_removal", *trips).select(
        "pu_zone", "received_at", "copies"
    )
    assert_rows(
        deduplicated_df, ("Harbour", datetime(2021, 3, 8, 4), 2), ("Harbour ", LATER, 1)
    )


def test_near_duplicates_group_transitively_within_five_second_tolerance(run_job):
    timings = [(7, "23:59:55", 600), (8, "00:00:00", 605), (8, "00:00:05", 610)]
    timings += [(8, "00:00:11", 610), (8, "00:00:05", 616)]
    trips = (
        make_trip(
            trip_date=date(2021, 3, day), time_pu=time, durata_viaggio_secondi=duration
        )
        for day, time, duration in timings
    )
    first_pickup = datetime(2021, 3, 7, 23, 59, 55)
    last_pickup = datetime(2021, 3, 8, 0, 0, 5)
    assert_rows(
        run_job("near_duplicate_trip_groups", *trips),
        (2, "Green", 1, 2, first_pickup, last_pickup, 600, 3),
    )


def test_column_profile_counts_nan_and_signed_zero_once_and_measures_code_points(
    run_job,
):
    values = zip(
        [0.0, -0.0, math.nan, math.nan, 4.0, None], ["", "𝔘𝔘", "a", "A", None, None]
    )
    rows = [
        make_feed_row(GREEN, extra=extra, taxicolor=color) for extra, color in values
    ]
    assert_rows(
        run_job("feed_column_profile", green_trips=rows).where(
            "column_name IN ('extra', 'taxicolor')"
        ),
        ("green", "extra", 6, 1, 3, 0.0, 4.0, None),
        ("green", "taxicolor", 6, 2, 4, None, None, 2),
        ("yellow", "extra", 0, 0, 0, None, None, None),
        ("yellow", "taxicolor", 0, 0, 0, None, None, None),
    )


def test_truncated_value_can_collide_with_existing_value(run_job):
    trips = (
        make_trip(taxicolor=color) for color in ("Yellow", "Yellow", "Yello", "𝔘" * 5)
    )
    assert_rows(
        run_job("declared_length_overflow", *trips),
        ("taxicolor", "Yellow", "Yello", 2, 2),
    )


def test_calendar_conflict_resolves_to_numeric_minimum(run_job):
    assert_rows(
        run_job(
            "calendar_conflicts",
            *(make_trip(fiscalmonthnumber=number) for number in (10, 10, 9, None)),
        ),
        (DAY, "fiscalmonthnumber", "9", 1, True),
        (DAY, "fiscalmonthnumber", "10", 2, False),
    )


def test_trip_is_late_when_received_at_least_two_calendar_days_later(run_job):
    arrivals = (
        datetime(2021, 3, 6, 23, 59),
        datetime(2021, 3, 8, 23, 59, 59),
        datetime(2021, 3, 9),
    )
    trips = (make_trip(received_at=arrival) for arrival in arrivals)
    assert_rows(run_job("late_arrival_report", *trips), (MARCH, "Green", 3, 1, 1, 2, 2))


def test_zone_audit_assigns_first_matching_status_to_pickup_and_dropoff(run_job):
    trips = (
        make_trip(pu_borough=borough) for borough in ("Île", "", " ÎLE ", "Elsewhere")
    )
    audit_df = run_job(
        "zone_lookup_audit",
        *trips,
        make_trip(pu_location_id=None),
        taxi_zones=[make_zone(1, "Île", "Harbour")],
    )
    statuses = (
        ("pickup", 1, status, 1)
        for status in ("match", "missing", "spelling", "different")
    )
    assert_rows(
        audit_df, *statuses, ("pickup", None, "no_id", 1), ("dropoff", 2, "unlisted", 5)
    )


def test_only_missing_boroughs_are_repaired(run_job):
    repaired_df = run_job(
        "borough_repair",
        green_trips=[
            make_feed_row(GREEN, pu_borough="", do_borough=" "),
            make_feed_row(GREEN, pu_borough="NA"),
        ],
        yellow_trips=[make_feed_row(YELLOW, do_borough=None)],
        taxi_zones=[make_zone(1, "Listed", "Harbour"), make_zone(2, "", "Old Town")],
    )
    assert_rows(
        repaired_df,
        ("green", DAY, "08:15:30", 1, 2, 13.3, "Listed", " ", True),
        ("yellow", DAY, "08:15:30", 1, 2, 13.3, "North", None, False),
    )


def test_point_in_polygon_includes_boundary_and_excludes_concavity(run_job):
    concave_zone = make_zone(
        1, "North", "Notched", [(0, 0), (4, 0), (4, 4), (2, 2), (0, 4)]
    )
    adjacent_zone = make_zone(2, "North", "Beside", [(4, 0), (8, 0), (8, 4), (4, 4)])
    expected_zones = {
        (3.0, 3.0): 1,
        (2.0, 2.0): 1,
        (2.0, 3.0): None,
        (4.0, 1.0): 1,
        (5.0, 2.0): 2,
        (math.nan, 1.0): None,
    }
    rows = [
        {"pulocationid": n, "pickup_longitude": x, "pickup_latitude": y}
        for n, (x, y) in enumerate(expected_zones)
    ]
    result_df = run_job(
        "zone_from_coordinates",
        green_trips=rows,
        taxi_zones=[concave_zone, adjacent_zone],
    )
    assert_rows(
        result_df,
        ("dropoff", None, None, 6),
        *(("pickup", *ids, 1) for ids in enumerate(expected_zones.values())),
    )


def test_zone_history_adds_version_for_reverted_name_but_not_for_date_gap(run_job):
    names = [(0, "A"), (9, "A"), (9, "B"), (10, "B"), (10, "B"), (10, "A"), (11, "A")]
    assert_rows(
        run_job(
            "zone_name_history",
            *(
                make_trip(trip_date=DAY + timedelta(days), pu_zone=name)
                for days, name in names
            ),
        ),
        (1, 1, "A", DAY, date(2021, 3, 17)),
        (1, 2, "B", date(2021, 3, 17), date(2021, 3, 18)),
        (1, 3, "A", date(2021, 3, 18), None),
    )


def test_single_value_can_widen_inferred_type(run_job):
    records = [
        "header,,,",
        '-1,1,2020-02-29,"2021-01-01"',
        f"{'9' * 18},{'9' * 19},2021-02-29,",
    ]
    lines = [
        {"line_no": n, "raw_line": record + "," * 25}
        for n, record in enumerate(records, start=1)
    ]
    assert_rows(
        run_job("csv_type_inference", green_lines=lines).where(
            "feed = 'green' AND field_no <= 5"
        ),
        ("green", 1, 0, 2, 0, 0, 0, "bigint"),
        ("green", 2, 0, 1, 1, 0, 0, "double"),
        ("green", 3, 0, 0, 0, 1, 1, "string"),
        ("green", 4, 1, 0, 0, 1, 0, "date"),
        ("green", 5, 2, 0, 0, 0, 0, "string"),
    )


def test_every_row_is_accounted_for_once(run_job):
    rows = [
        make_feed_row(GREEN, time_do=time)
        for time in ("08:15:30.999", "08:15:29", "8:15", "25:00:00")
    ]
    rows.append(make_feed_row(GREEN, time_do="08:15:30", do_borough=""))
    assert_rows(
        run_job("etl_row_accounting", green_trips=rows),
        ("green", MARCH, 5, 1, 1, 3, 1, 1),
    )


def test_diff_matches_identical_rows_one_to_one_and_reports_remaining_changes(spark):
    old_rows = [make_trip(vendorid=1, extra=0.0)] * 3 + [
        make_trip(),
        make_trip(vendorid=4, extra=1.0),
        make_trip(vendorid=4, mta_tax=1.0),
    ]
    new_rows = [
        make_trip(vendorid=1, extra=-0.0),
        make_trip(total_amount=None, dayname="x"),
        make_trip(vendorid=None),
    ]
    new_rows += [make_trip(vendorid=4), make_trip(vendorid=4, extra=1.0, mta_tax=1.0)]
    diff_df = diff_rows(
        make_dataframe(spark, old_rows), make_dataframe(spark, new_rows)
    )
    summary_df = summarise_changes(diff_df)
    assert_rows(
        summary_df.select("vendorid", *summary_df.columns[7:]),
        (1, "removed", 2, 0, 26.6, None, None),
        (2, "changed", 1, 1, 13.3, None, "total_amount,dayname"),
        (4, "changed", 2, 2, 26.6, 26.6, ""),
        (None, "added", 0, 1, None, 13.3, None),
    )
    changes_df = (
        to_change_records(diff_df).where("vendorid < 3").select("action", "vendorid")
    )
    assert_rows(changes_df, ("delete", 1), ("delete", 1), ("delete", 2), ("insert", 2))


def test_each_row_is_loaded_as_repaired_fact_or_rejected_with_reason(spark, tmp_path):
    overnight_fields = {
        "taxicolor": " GREEN",
        "trip_type": None,
        "time_pu": "23:50",
        "time_do": "0:10",
    }
    versions = [
        make_trip(**overnight_fields, fiscalmonthname="April", payment_type=code)
        for code in ("9", "10", "10")
    ]
    refund_pair = [make_trip(), make_trip(total_amount=-13.3)]
    no_location_trip = make_trip(pu_location_id=None, taxicolor="Blue")
    zones_df = make_dataframe(spark, [make_zone(1, None, "Listed")], "taxi_zones")
    assert_rows(
        load_repaired_warehouse(
            make_dataframe(spark, [*versions, *refund_pair, no_location_trip]),
            zones_df,
            str(tmp_path),
        ),
        ("March", "Green", 10, "Listed", 1, 13.3, 20.0),
        ("March", None, 1, None, 1, 13.3, 12.25),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/left_out").select(
        "reason", "payment_type"
    )
    assert_rows(
        rejected_df,
        ("superseded", "9"),
        ("copy", "10"),
        ("refunded", "1"),
        ("refund", "1"),
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/marts/tables/DataMart_5"), (None, 2))
