"""Check each report's boundary cases against manually calculated rows."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from tests.made_up import make_trip, make_zone
from tests.support import assert_rows

# The default test trip's date (a Sunday), the following day, and its month.
DAY = date(2021, 3, 7)
NEXT_DAY = date(2021, 3, 8)
MARCH = date(2021, 3, 1)


def make_timed_trip(time_pu: str, seconds: int, **overrides) -> dict:
    return make_trip(time_pu=time_pu, durata_viaggio_secondi=seconds, **overrides)


def test_revenue_rollup_uses_calendar_periods(run_job):
    april_trip = make_trip(
        trip_date=date(2021, 4, 1), total_amount=-3.3, passenger_count=None
    )
    assert_rows(
        run_job(
            "revenue_calendar_rollup",
            make_trip(),
            april_trip,
            make_trip(trip_date=None),
        ),
        ("day", 2021, 1, 3, 7, 1, 1, 2.5, 13.3),
        ("day", 2021, 2, 4, 1, 1, None, 2.5, -3.3),
        ("month", 2021, 1, 3, None, 1, 1, 2.5, 13.3),
        ("month", 2021, 2, 4, None, 1, None, 2.5, -3.3),
        ("quarter", 2021, 1, None, None, 1, 1, 2.5, 13.3),
        ("quarter", 2021, 2, None, None, 1, None, 2.5, -3.3),
        ("year", 2021, None, None, None, 2, 1, 5.0, 10.0),
        ("all", None, None, None, None, 2, 1, 5.0, 10.0),
    )


def test_cube_distinguishes_null_vendor_from_grand_total(run_job):
    null_vendor_trip = make_trip(vendorid=None, total_amount=None, do_location_id=None)
    assert_rows(
        run_job(
            "trip_cube",
            make_trip(),
            make_trip(pu_location_id=2, do_location_id=1),
            null_vendor_trip,
        ).where("rolled_up IN (13, 15)"),
        (13, None, None, 2, None, 2, 26.6, 13.3, 2),
        (13, None, None, None, None, 1, None, None, 0),
        (15, None, None, None, None, 3, 26.6, 13.3, 2),
    )


def test_time_bands_change_on_the_hour(run_job):
    trips = [make_trip(time_pu=time) for time in ("05:59:59", " 6:00", "24:00:00")] + [
        make_trip(trip_date=None)
    ]
    assert_rows(
        run_job("weekday_time_band_demand", *trips),
        ("North", 0, "Notte", 1, 0.25, 13.3),
        ("North", 0, "Mattina", 1, 0.25, 13.3),
        ("North", 0, "Sconosciuta", 1, 0.25, 13.3),
        ("North", None, "Mattina", 1, 0.25, 13.3),
    )


def test_borough_flows_use_zone_lookup_and_null_safe_reverse_match(run_job):
    trips = (
        make_trip(),
        make_trip(),
        make_trip(pu_location_id=None, do_location_id=1),
        make_trip(do_location_id=1),
    )
    assert_rows(
        run_job(
            "borough_flow_matrix",
            *trips,
            taxi_zones=[make_zone(1, "Listed", "Harbour")],
        ),
        ("Listed", None, 2, 26.6, 2.5, 1),
        (None, "Listed", 1, 13.3, 2.5, 2),
        ("Listed", "Listed", 1, 13.3, 2.5, 1),
    )


def test_only_uppercase_y_counts_as_store_and_forward(run_job):
    trips = (
        make_trip(store_and_fwd_flag=flag, passenger_count=n)
        for flag, n in (("Y", 0), ("y", 3), (None, None))
    )
    assert_rows(
        run_job(
            "vendor_scorecard",
            *trips,
            make_trip(vendorid=None, store_and_fwd_flag=None),
        ),
        (MARCH, 2, 3, 0.75, 39.9, 1.5, 0.5),
        (MARCH, None, 1, 0.25, 13.3, 1.0, None),
    )


def test_tip_rate_uses_only_valid_card_trips(run_job):
    card_trips = (
        make_trip(payment_type=" 1.0"),
        make_trip(fare_amount=0.0),
        make_trip(tip_amount=math.nan),
        make_trip(fare_amount=30.0),
    )
    other_trips = (
        make_trip(payment_type=code) for code in ("+2", "004", "5", "CARD", None)
    )
    assert_rows(
        run_job("payment_mix_per_zone", *card_trips, *other_trips),
        (1, 4, 1, 0, 1, 3, 0.1),
    )


def test_growth_is_null_when_comparison_month_is_missing(run_job):
    months = [
        date(2021, 1, 1),
        date(2021, 12, 1),
        date(2021, 12, 1),
        *[date(2022, 1, 1)] * 3,
        date(2022, 3, 1),
    ]
    assert_rows(
        run_job(
            "zone_month_growth",
            *(make_trip(trip_date=month, total_amount=1.0) for month in months),
        ),
        (1, date(2021, 1, 1), 1, None, None, 1.0),
        (1, date(2021, 12, 1), 2, None, None, 3.0),
        (1, date(2022, 1, 1), 3, 0.5, 2.0, 3.0),
        (1, date(2022, 3, 1), 1, None, None, 4.0),
    )


def test_rolling_means_use_calendar_day_windows(run_job):
    window_counts_by_offset = {0: (1, 1), 6: (2, 2), 7: (2, 3), 27: (1, 4), 28: (2, 4)}
    assert_rows(
        run_job(
            "zone_rolling_demand",
            *(
                make_trip(trip_date=DAY + timedelta(days))
                for days in window_counts_by_offset
            ),
        ),
        *(
            (1, DAY + timedelta(days), 1, count_7d / 7, count_28d / 28)
            for days, (count_7d, count_28d) in window_counts_by_offset.items()
        ),
    )


def test_top_routes_breaks_ties_by_location_id_and_keeps_top_ten(run_job):
    assert_rows(
        run_job(
            "top_routes_per_month",
            *(
                make_trip(do_location_id=dropoff_id)
                for dropoff_id in [*range(1, 12), 11, None]
            ),
        ),
        (MARCH, 1, 1, 11, 2, 2 / 12, 26.6),
        *(
            (MARCH, dropoff_id + 1, 1, dropoff_id, 1, 1 / 12, 13.3)
            for dropoff_id in range(1, 10)
        ),
    )


def test_duration_percentiles_are_not_interpolated(run_job):
    trips = (
        make_timed_trip("08:00", seconds) for seconds in [0, *range(1, 10), -86_300]
    )
    assert_rows(run_job("route_duration_percentiles", *trips), (1, 2, 10, 5, 9, 100))


def test_fare_at_iqr_threshold_is_not_an_outlier(run_job):
    fares = [
        3.9,
        4.0,
        10.0,
        10.0,
        10.0,
        11.0,
        11.0,
        12.0,
        12.0,
        12.0,
        18.0,
        18.1,
        -50.0,
        math.inf,
    ]
    assert_rows(
        run_job(
            "route_fare_outliers", *(make_trip(fare_amount=fare) for fare in fares)
        ),
        (DAY, "08:15:30", 2, 1, 2, 3.9, 10.0, 12.0, "low"),
        (DAY, "08:15:30", 2, 1, 2, 18.1, 10.0, 12.0, "high"),
    )


def test_peak_concurrency_excludes_midnight_dropoff_from_next_day(run_job):
    overnight_trip = make_timed_trip("23:59:00", 61, trip_date=date(2021, 3, 20))
    assert_rows(
        run_job(
            "peak_concurrent_trips",
            make_timed_trip("23:40", 600),
            make_timed_trip("23:50", -85_800),
            make_timed_trip("23:55", 60),
            overnight_trip,
        ),
        (DAY, 2, datetime(2021, 3, 7, 23, 55)),
        (date(2021, 3, 20), 1, datetime(2021, 3, 20, 23, 59)),
        (date(2021, 3, 21), 1, datetime(2021, 3, 21)),
    )


def test_cumulative_net_flow_resets_at_midnight(run_job):
    assert_rows(
        run_job(
            "zone_hourly_net_flow",
            make_timed_trip("22:59:59", 1),
            make_timed_trip("23:50", -85_800),
            make_timed_trip("10:00", 0),
        ),
        (1, datetime(2021, 3, 7, 22), 1, 0, -1, -1),
        (1, datetime(2021, 3, 7, 23), 1, 0, -1, -2),
        (2, datetime(2021, 3, 7, 23), 0, 1, 1, 1),
        (2, datetime(2021, 3, 8, 0), 0, 1, 1, 1),
    )


def test_shareable_trips_match_within_300_seconds_across_midnight(run_job):
    next_day_trips = (
        make_trip(trip_date=NEXT_DAY, time_pu=time)
        for time in ("00:03:00", "00:03:00", "00:08:01")
    )
    assert_rows(
        run_job("shareable_trips", make_trip(time_pu="23:58:00"), *next_day_trips),
        (1, 4, 3, 3),
    )


def test_next_pickup_is_strictly_after_dropoff(run_job):
    return_leg = {"trip_date": NEXT_DAY, "pu_location_id": 2, "do_location_id": 1}
    trips = (
        make_timed_trip("23:50", -85_800),
        make_timed_trip("00:00:00", 60, **return_leg),
        make_timed_trip("00:00:07", 60, **return_leg),
    )
    assert_rows(
        run_job("dropoff_to_next_pickup", *trips), (2, 0, 1, 1, 7), (1, 0, 2, 0, None)
    )


def test_mart_variants_differ_on_unmatched_and_zero_duration_trips(run_job):
    trips = (
        make_trip(),
        make_trip(durata_viaggio_minuti="0,0"),
        make_trip(trip_date=None),
    )
    assert_rows(
        run_job("mart_variant_gap", *trips).where("mart = 'DataMart_1'"),
        ("DataMart_1", "March", 2.0, 1.0, -1.0),
        ("DataMart_1", None, None, 1.0, None),
    )


def test_trip_received_at_cutoff_counts_as_revision(run_job):
    late_trips = (
        make_trip(pu_zone=zone, total_amount=20.0, received_at=datetime(2022, 7, 1))
        for zone in ("Harbour", "New")
    )
    assert_rows(
        run_job(
            "mart_revision_report", make_trip(total_amount=10.0), *late_trips
        ).where("mart = 'DataMart_2'"),
        ("DataMart_2", "Harbour", 10.0, 15.0, 5.0),
        ("DataMart_2", "New", None, 20.0, None),
    )


def test_overnight_trip_inflates_mean_duration(run_job):
    trips = make_timed_trip(
        "23:50", -85_200, durata_viaggio_minuti="-1420,0"
    ), make_timed_trip("08:00", 600, durata_viaggio_minuti="10,0")
    assert_rows(
        run_job("overnight_bias_per_color", *trips), ("Green", 2, 1, 715.0, 15.0)
    )
