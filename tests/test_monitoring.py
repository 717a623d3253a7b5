"""Test that the monitors detect faults injected into otherwise stable feeds."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import pytest

from farehouse.plans.quality.feed_files import audit_files
from farehouse.plans.quality.monitoring import (
    check_daily_volumes,
    measure_monthly_drift,
)
from farehouse.sources.schemas import GREEN, LINES_SCHEMA, YELLOW
from tests.made_up import make_feed_row, make_dataframe, make_trip
from tests.support import collect_rows


def test_file_audit_detects_header_mismatch_and_duplicate_file(spark):
    header = ",".join(GREEN.schema.names)
    empty_record = "," * (len(GREEN.schema) - 1)
    # Synthetic files; "cut off" simulates a malformed line.
    files = {
        "a.csv": [header, empty_record, "cut off"],
        "again.csv": [header.upper(), "cut off", empty_record],
        "swapped.csv": [
            header.replace("extra,mta_tax", "mta_tax,extra"),
            empty_record,
            empty_record,
        ],
        "void.csv": [header.replace("trip_date", "Date")],
    }
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    rows = [
        dict(zip(LINES_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(numbered_lines)
    ]
    audit_df = audit_files(
        make_dataframe(spark, rows, "green_lines"),
        make_dataframe(spark, [], "yellow_lines"),
    )
    assert sorted(
        collect_rows(
            audit_df.select(
                "file_name", "header_as_declared", "malformed_lines", "copy_of"
            )
        )
    ) == [
        ("a.csv", True, 1, None),
        ("again.csv", True, 1, "a.csv"),
        ("swapped.csv", False, 0, None),
        ("void.csv", True, 0, None),
    ]


DAYS = [date(2021, 3, 1) + timedelta(n) for n in range(120)]


def make_daily_feed(spark, feed, volume_overrides: dict[date, int]):
    """Build a feed with 40 trips per day unless overridden, each received the next morning."""
    volumes = dict.fromkeys(DAYS, 40) | volume_overrides
    rows = (
        make_feed_row(
            feed,
            trip_date=day,
            received_at=datetime.combine(day + timedelta(1), time(4)),
        )
        for day in volumes
    )
    return make_dataframe(
        spark,
        [row for row in rows for _ in range(volumes[row["trip_date"]])],
        f"{feed.name}_trips",
    )


def get_alerts(report_df) -> list[tuple]:
    return sorted(
        row for row in collect_rows(report_df) if row[-1] in ("short", "surplus")
    )


def test_stable_feeds_raise_no_alerts_from_first_day(spark):
    report_df = check_daily_volumes(
        make_daily_feed(spark, GREEN, {date(1990, 1, 1): 1}),
        make_daily_feed(spark, YELLOW, {}),
    )
    statuses = [(day, None if day < DAYS[7] else "usual") for day in DAYS]
    assert sorted(collect_rows(report_df.select("trip_date", "status"))) == sorted(
        statuses * 2
    )


def test_alerts_on_missing_and_doubled_daily_volume(spark):
    green_df = make_daily_feed(spark, GREEN, {DAYS[8]: 0, DAYS[38]: 80, DAYS[40]: 33})
    report_df = check_daily_volumes(green_df, make_dataframe(spark, [], "yellow_trips"))
    assert get_alerts(report_df) == [
        ("green", DAYS[8], 0, 40.0, "short"),
        ("green", DAYS[38], 80, 40.0, "surplus"),
    ]


def test_alerts_on_every_day_of_long_or_ongoing_outage(spark):
    outage_days = {GREEN.name: DAYS[30:80], YELLOW.name: DAYS[40:]}
    report_df = check_daily_volumes(
        *(
            make_daily_feed(spark, feed, dict.fromkeys(outage_days[feed.name], 0))
            for feed in (GREEN, YELLOW)
        )
    )
    assert get_alerts(report_df) == [
        (feed, day, 0, 40.0, "short")
        for feed, days in outage_days.items()
        for day in days
    ]


def test_explicit_run_date_detects_outage_of_both_feeds(spark):
    report_df = check_daily_volumes(
        make_daily_feed(spark, GREEN, {}),
        make_daily_feed(spark, YELLOW, {}),
        today=DAYS[-1] + timedelta(2),
    )
    assert get_alerts(report_df) == [
        (feed, DAYS[-1] + timedelta(1), 0, 40.0, "short")
        for feed in ("green", "yellow")
    ]


def test_reports_drift_only_for_column_that_becomes_unparseable(spark):
    march = [make_trip(payment_type=code) for code in ("1", "1.0", "2", "2")]
    april = [
        make_trip(trip_date=date(2021, 4, 1), payment_type=code)
        for code in (" 1", "2", "CARD", "CASH", "CASH")
    ]
    june_after_gap = [make_trip(trip_date=date(2021, 6, 1))]
    drift_df = measure_monthly_drift(
        make_dataframe(spark, march + april + june_after_gap)
    ).where("drift > 0")
    assert collect_rows(drift_df) == [
        (date(2021, 4, 1), "payment_type", 5, 4, pytest.approx(0.6), None, 0.6)
    ]
