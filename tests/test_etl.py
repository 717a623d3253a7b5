"""Tests for the cleaning job's input and output files."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farehouse import jobs
from farehouse.plans.etl.cleaning import clean_feeds
from farehouse.plans.star.handoff_files import load_handoff_files
from farehouse.sources.feed_csv import (
    parse_valid_records,
    needs_validation,
    malformed_lines,
    read_csv_lines,
    read_data_lines,
)
from farehouse.sources.handoff_csv import (
    SINKS,
    read_handoff,
    read_large_handoff,
    sink_path,
    write_handoff,
)
from farehouse.sources.schemas import GREEN, HANDOFF_SCHEMA, ROUTED_SCHEMA, YELLOW
from tests.made_up import make_feed_row, make_dataframe, make_trip, write_tables
from tests.support import assert_same_table, collect_rows, run_sql, settings

HEADER = ",".join(HANDOFF_SCHEMA.names)


def read_output_lines(output_dir: Path, sink: str) -> list[str]:
    """Return a sink's data lines in file order, asserting that every file has a header and CRLF line endings."""
    files = sorted(Path(sink_path(f"{output_dir}/handoff", sink)).glob("*.csv"))
    assert files
    lines = []
    for file in files:
        header, *data_lines, trailing_text = (
            file.read_bytes().decode("utf-8").split("\r\n")
        )
        assert (header, trailing_text) == (HEADER, "")
        lines += data_lines
    return lines


def test_durations_and_routing(spark):
    times = [
        ("08:15:30.000", "08:27:45.999"),
        ("10:00:00.100", "10:00:00.900"),
        ("23:50:00", "00:10:00"),
        ("8:15", "8:15"),
        (None, None),
    ]
    yellow_rows = [
        make_feed_row(YELLOW, time_pu=pickup, time_do=dropoff)
        for pickup, dropoff in times
    ]
    green_rows = [
        make_feed_row(GREEN, pu_borough=None),
        make_feed_row(GREEN, do_borough=""),
    ]
    trips_df = clean_feeds(
        make_dataframe(spark, green_rows, "green_trips"),
        make_dataframe(spark, yellow_rows, "yellow_trips"),
    )
    assert trips_df.schema.simpleString() == ROUTED_SCHEMA.simpleString()
    assert collect_rows(
        trips_df.select(
            "time_pu", "durata_viaggio_secondi", "durata_viaggio_minuti", "sink"
        )
    ) == [
        ("08:15:30", 735, 12.25, "clean"),
        ("10:00:00", 0, 0.0, "reject"),
        ("23:50:00", -85_200, -1_420.0, "clean"),
        ("8:15", None, None, "clean"),
        (None, None, None, "clean"),
    ]


def test_wrap_midnight_corrects_overnight_durations(spark):
    green_rows = [
        make_feed_row(GREEN, time_pu="23:50:00", time_do=dropoff)
        for dropoff in ("00:10:00", "23:55:00", "23:50:00", None)
    ]
    trips_df = clean_feeds(
        make_dataframe(spark, green_rows, "green_trips"),
        make_dataframe(spark, [], "yellow_trips"),
        wrap_midnight=True,
    )
    assert collect_rows(
        trips_df.select("durata_viaggio_secondi", "durata_viaggio_minuti", "sink")
    ) == [
        (1_200, 20.0, "clean"),
        (300, 5.0, "clean"),
        (0, 0.0, "reject"),
        (None, None, "clean"),
    ]


def test_handoff_csv_format_and_overwrite_on_rerun(spark, tiny_dir, tmp_path):
    row = make_feed_row(
        GREEN,
        pu_zone='Pier "9", East',
        do_zone=" padded ",
        tip_amount=2.0005,
        extra=-0.001,
        vendorid=None,
    )
    jobs.etl_clean_trips(spark, tiny_dir, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out", "reject")
    jobs.etl_clean_trips(
        spark, write_tables(tmp_path / "in", green_trips=[row]), f"{tmp_path}/out"
    )
    assert read_output_lines(tmp_path / "out", "reject") == []
    assert read_output_lines(tmp_path / "out", "clean") == [
        'N,1,2.5,10,0,0.5,2,0,0.3,13.3,1,1,Green,2021-03-07,1,North,"Pier ""9"", East",2,Île, padded ,'
        '2021,1,3,0,Sunday,March,7,,08:15:30,08:27:45,735,"12,25"'
    ]


def test_green_rows_precede_yellow_rows_in_each_sink(spark, tmp_path):
    feeds = {
        f"{feed.name}_trips": [
            make_feed_row(feed, taxicolor=feed.name, time_do=dropoff)
            for dropoff in ["08:15:30", "09:00:00"] * size
        ]
        for feed, size in ((GREEN, 5), (YELLOW, 500))
    }
    jobs.etl_clean_trips(spark, write_tables(tmp_path / "in", **feeds), str(tmp_path))
    for sink in SINKS:
        colors = [
            row["taxicolor"]
            for row in csv.DictReader(
                read_output_lines(tmp_path, sink), HANDOFF_SCHEMA.names
            )
        ]
        assert colors == ["green"] * 5 + ["yellow"] * 500


@pytest.mark.parametrize("split_bytes", ["128m", "4000"])
def test_preserves_input_order_regardless_of_split_size(spark, tmp_path, split_bytes):
    table = make_dataframe(
        spark,
        [make_feed_row(GREEN, passenger_count=n) for n in range(300)],
        "green_trips",
    ).toArrow()
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        table, f"{data_dir}/green_trips.parquet/large.parquet", row_group_size=40
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        jobs.etl_clean_trips(spark, data_dir, str(tmp_path))
    assert [
        int(line.split(",")[1]) for line in read_output_lines(tmp_path, "clean")
    ] == list(range(300))


def write_external_file(path: Path, columns: list[str], vendor: int) -> None:
    """Write a single-trip CSV with an upstream-style header, bypassing the farehouse writer."""
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        header = [
            "Date" if name == "trip_date" else name.capitalize() for name in columns
        ]
        csv.writer(file).writerows(
            [header, [make_trip(vendorid=vendor).get(name) for name in columns]]
        )


def test_external_files_are_mapped_by_header_or_rejected(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    write_external_file(input_dir / "plain [1].csv", HANDOFF_SCHEMA.names, vendor=1)
    write_external_file(
        input_dir / "reversed.csv",
        ["remark", *reversed(HANDOFF_SCHEMA.names), "remark"],
        vendor=2,
    )
    write_external_file(
        input_dir / "unfit.csv", [*HANDOFF_SCHEMA.names[1:], "tip_amount"], vendor=3
    )
    (input_dir / "void.csv").touch()
    star = load_handoff_files(spark, str(input_dir), str(tmp_path))
    loaded_df = star.trips().select("vendor_code", "data", "tip_amount", "tolls_amount")
    assert sorted(collect_rows(loaded_df)) == [
        (vendor, date(2021, 3, 7), 2.0, 0.0) for vendor in (1, 2)
    ]
    _, *rejected_files = csv.reader(
        (tmp_path / "refused_files.csv").read_text().splitlines()
    )
    assert {
        Path(name).name: header_errors for name, *header_errors in rejected_files
    } == {
        "unfit.csv": ["store_and_fwd_flag", "tip_amount"],
        "void.csv": [HEADER, ""],
    }
    with pytest.raises(ValueError, match="2 files"):
        read_large_handoff(spark, str(input_dir))


def test_positional_read_fails_on_swapped_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("tip_amount,tolls_amount", "tolls_amount,tip_amount")
    )
    with pytest.raises(Exception, match="CSV header"):
        read_handoff(spark, str(tmp_path)).collect()


def test_returned_lines_match_written_files(spark, any_dir, tmp_path):
    returned_lines = Counter(
        collect_rows(jobs.etl_csv_files(spark, any_dir, str(tmp_path)))
    )
    assert returned_lines == Counter(
        (sink, line) for sink in SINKS for line in read_output_lines(tmp_path, sink)
    )


def test_every_data_line_is_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    jobs.csv_quarantine(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").where("feed = 'green'")
    assert {reason for (reason,) in collect_rows(quarantine_df.select("reason"))} == {
        "shape",
        "value",
    }
    processed_df = (
        jobs.green_csv_read(spark, awkward_dir)
        .select("line_id")
        .union(quarantine_df.select("line_id"))
    )
    assert_same_table(
        processed_df,
        run_sql("SELECT line_id FROM green_lines WHERE line_no > 1", awkward_dir),
    )


def test_quarantines_invalid_dates_and_int64_overflows(spark):
    # Synthetic records with a single populated field, holding a valid or invalid boundary value.
    days = [
        f"{year}-{month:02d}-{day:02d}"
        for year in (2020, 2021)
        for month in range(14)
        for day in range(33)
    ]
    integers = [
        "9" * 18,
        "9" * 19,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9.223.372.036.854.775.808",
        "1.",
    ]
    cases = [("trip_date", day) for day in days] + [
        ("vendorid", integer) for integer in integers
    ]
    records = (
        ",".join(text if name == field else "" for name in GREEN.schema.names)
        for field, text in cases
    )
    lines = [
        {"line_id": n, "line_no": 2, "raw_line": record}
        for n, record in enumerate(records)
    ]
    lines = make_dataframe(spark, lines, "green_lines")
    valid_values = {str(date(2020, 1, 1) + timedelta(n)) for n in range(731)}
    valid_values |= {text for text in integers if int(text.replace(".", "")) < 2**63}
    valid_ids = {n for n, (_, text) in enumerate(cases) if text in valid_values}
    assert {n for n, *_ in collect_rows(parse_valid_records(lines, GREEN))} == valid_ids
    assert {n for n, *_ in collect_rows(malformed_lines(lines, GREEN))} == set(
        range(len(cases))
    ) - valid_ids


def test_line_numbers_are_correct_across_input_splits(spark, tiny_dir, tmp_path):
    lines = [
        line
        for (line,) in collect_rows(
            run_sql("SELECT raw_line FROM green_lines ORDER BY line_id", tiny_dir)
        )
    ]
    files = {"a.csv": lines, "b.csv": [lines[0], "", "broken"]}
    for (name, content), line_ending in zip(files.items(), ("\r\n", "\n")):
        (tmp_path / name).write_bytes(
            "".join(line + line_ending for line in content).encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_df = read_csv_lines(spark, str(tmp_path))
        unnumbered_df = read_data_lines(spark, str(tmp_path))
        assert unnumbered_df.rdd.getNumPartitions() > 5
        actual = sorted(
            (Path(name).name, line_no, line)
            for _, name, line_no, line in collect_rows(numbered_df)
        )
        assert actual == [
            (name, *numbered_line)
            for name, content in files.items()
            for numbered_line in enumerate(content, 1)
        ]
        expected_df = jobs.green_csv_read(spark, tiny_dir).drop("line_id")
        for lines_df in (numbered_df, unnumbered_df):
            assert_same_table(
                parse_valid_records(lines_df, GREEN).drop("line_id"), expected_df
            )
        assert_same_table(
            read_csv_lines(spark, str(tmp_path), needs_validation(GREEN)),
            numbered_df.where(needs_validation(GREEN)),
        )


def test_unnumbered_lines_are_read_verbatim(spark, tmp_path):
    # Synthetic lines covering content that a CSV parser might treat specially.
    lines = ['"a, ""b""",c', " padded ,\t", '#"open', "back\\slash\\", "header", "é𝔘"]
    (tmp_path / "odd.csv").write_bytes("\r\n".join(["header", *lines]).encode())
    assert [
        line for *_, line in collect_rows(read_data_lines(spark, str(tmp_path)))
    ] == lines


@pytest.mark.parametrize(
    ("zone", "is_split"),
    [('Pier "9", East', True), ("Two\r\nlines", False), ("Return\r", False)],
)
def test_large_handoff_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, zone, is_split
):
    trips_df = make_dataframe(
        spark, [make_trip(vendorid=n) for n in range(200)] + [make_trip(pu_zone=zone)]
    ).drop("received_at")
    write_handoff(trips_df.coalesce(1), str(tmp_path))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loaded_df = read_large_handoff(spark, str(tmp_path))
        assert (loaded_df.rdd.getNumPartitions() > 1) == is_split
        assert_same_table(loaded_df, trips_df)


@pytest.mark.parametrize("columns", ["*", "passenger_count"])
@pytest.mark.parametrize("read", [read_handoff, read_large_handoff])
def test_handoff_read_fails_on_malformed_record(spark, tmp_path, read, columns):
    # Synthetic record truncated after its third field.
    (tmp_path / "cut.csv").write_text(f"{HEADER}\r\nN,1,2.5")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(spark, str(tmp_path)).select(columns).collect()
