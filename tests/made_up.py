"""Synthetic test rows and tables, including deliberately malformed text and numbers."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FLAG,
    GREEN,
    TEXT,
    YELLOW,
    Feed,
)
from farehouse.sources.tables import TABLES

DEFAULT_TRIP = {
    "store_and_fwd_flag": "N",
    "passenger_count": 1,
    "trip_distance": 2.5,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
    "payment_type": "1",
    "trip_type": "1",
    "taxicolor": "Green",
    "trip_date": date(2021, 3, 7),
    "pu_location_id": 1,
    "pu_borough": "North",
    "pu_zone": "Harbour",
    "do_location_id": 2,
    "do_borough": "Île",
    "do_zone": "Old Town",
    "fiscalyear": 2021,
    "fiscalquarter": 1,
    "fiscalmonthnumber": 3,
    "dayofweek": 0,
    "dayname": "Sunday",
    "fiscalmonthname": "March",
    "dayofmonthnumber": 7,
    "vendorid": 2,
    "time_pu": "08:15:30",
    "time_do": "08:27:45",
    "durata_viaggio_secondi": 735,
    "durata_viaggio_minuti": "12,25",
    "received_at": datetime(2021, 3, 8, 4),
}

_DATES = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(2018, 1, 7),
    date(2018, 11, 3),
    date(2018, 11, 4),
    date(2021, 7, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 6, 30),
    date(2022, 7, 1),
    date(2041, 4, 7),
]
_EDGE_CASE_TIMES = [
    *(
        "8:15",
        "8:5:3",
        " 8:15:30",
        "8:15 ",
        "25:10:00",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "--:--:--",
        "-1:00:00",
    ),
    *(
        "no signal",
        "",
        "2021-01-01 10:00:00",
        "10:00:00.000",
        "1x:2y:3z",
        "1: 2: 3",
        "1:2:3:4",
        "10:00\n",
        "１:２:３",
    ),
]
_EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    0.0004,
    -0.0004,
    0.0005,
    0.0015,
    0.125,
    2.0005,
    2.675,
    1.005,
    12345678.9,
    1.9,
    -1.9,
]
_NON_FINITE_NUMBERS = [math.nan, math.inf, -math.inf]
_BOROUGHS = [
    "North",
    "North",
    "Île",
    "Île",
    " NORTH ",
    "Île",
    "NA",
    "",
    " ",
    "Northumberland",
    "Northumbe",
]
_ZONES = [
    *(
        "Harbour",
        "Harbour",
        "Old Town",
        "Old Town",
        "harbour ",
        "",
        "null",
        'Pier "9", East',
        "Back\\slash\\",
    ),
    *(
        "Two\nlines",
        "Two\r\nlines",
        "Return\r",
        "#1",
        "𝔘" * 34,
        "～",
        "x" * 33,
        "x" * 34,
        "x" * 5_000,
    ),
]
_TEXTS = {
    "store_and_fwd_flag": ["Y", "N", "y", ""],
    "payment_type": [
        "1",
        "1",
        "2",
        " 1 ",
        "1.0",
        "+3",
        "-4",
        "004",
        "1.00",
        "1.5",
        "CARD",
        "",
        "1234567890",
        "1\n",
    ],
    "trip_type": ["1", "1", "2", "", "Green"],
    "taxicolor": ["Green", "Green", "Yellow", "Yello", "green", "", "1"],
    "dayname": ["Monday", "Sunday", "monday"],
    "fiscalmonthname": ["March", "May", "march", "𝔘", "～"],
    "durata_viaggio_minuti": [
        "12,25",
        "-1420,0",
        "0,0",
        "3.5",
        " 7 ",
        "1e2",
        ",5",
        "1,2,3",
        "NaN",
        "1e999",
        "5d",
        "",
    ],
}
_CSV_VALUES = {
    BIGINT: (
        ["1", "2", "2.021", "-0", "007", '"12"', "9223372036854775807"],
        ["9223372036854775808", "+1", " 1", "."],
    ),
    DOUBLE: (
        ["1.0", "2.675", '"1,234.5"', ".5", "5.", "-0.0004", "2.0005", "98765432109"],
        ["1e3", "1.2.3", "NaN", "-"],
    ),
    DATE: (
        ["2021-03-07", '"2020-02-29"', "1969-12-31"],
        ["2021-02-29", "2021-3-7", "0000-01-01", "2021-03-07 "],
    ),
    FLAG: (["Y", "yes", "TRUE", "1", "N", "No", " Y", "maybe"], ['Y"']),
    TEXT: (
        [
            "North",
            '"a, b"',
            '"say ""hi"""',
            '""""',
            '","',
            " padded ",
            "NA",
            "a\\",
            "x\ry",
        ],
        ['a"b', '"a"b', '"a'],
    ),
}


def make_trip(**overrides) -> dict:
    """Build a default hand-off trip with the given column overrides."""
    return {**DEFAULT_TRIP, **overrides}


def make_feed_row(feed: Feed, **overrides) -> dict:
    """Build the default trip in the feed's schema. ``overrides`` use the hand-off column names."""
    values = make_trip(
        **{"store_and_fwd_flag": False, "payment_type": 1, "trip_type": 1, **overrides}
    )
    return {
        name: values.get(feed.renames.get(name, name))
        for name in [*feed.schema.names, "received_at"]
    }


def format_time_of_day(seconds: int) -> str:
    """Format seconds since midnight as ``HH:mm:ss``."""
    return f"{seconds // 3600 % 24:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def _make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], table_name: str = "ready_trips"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), TABLES[table_name]
    )


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: Sequence[dict]
) -> None:
    """Atomically add a Parquet file to a table directory so that streaming readers never see a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a data directory with two files per table. Omitted tables are written empty."""
    for table_name in TABLES:
        rows = tables.get(table_name, [])
        append_parquet_file(data_dir, table_name, rows[: len(rows) // 2])
        append_parquet_file(data_dir, table_name, rows[len(rows) // 2 :])
    return str(data_dir)


def _make_edge_case_value(rng: random.Random, column: str, data_type) -> object:
    if column == "received_at":
        days = rng.choice([-400, -30, -1, 0, 1, 30])
        return datetime(2022, 7, 1) + timedelta(days=days, seconds=rng.randint(-1, 1))
    if rng.random() < 0.04:
        return None
    if column.startswith("time_"):
        seconds_from_midnight = rng.choice([0, 0, 300, -300, 600, 1800]) + rng.randint(
            -12, 12
        )
        return (
            rng.choice(_EDGE_CASE_TIMES)
            if rng.random() < 0.2
            else format_time_of_day(seconds_from_midnight)
        )
    if column == "durata_viaggio_secondi":
        return rng.choice([0, 12, 600, 600, -85_800, 86_400, -86_400]) + rng.randint(
            -8, 8
        )
    if column.endswith("itude"):
        return (
            rng.choice(_NON_FINITE_NUMBERS)
            if rng.random() < 0.02
            else rng.randint(-2, 18) / 2
        )
    if column.endswith(("_borough", "_zone")):
        return rng.choice(_BOROUGHS if column.endswith("_borough") else _ZONES)
    if data_type == DOUBLE:
        candidates = rng.choices(
            [[1.0, 2.0, 2.5, 3.0, -2.0], _EDGE_CASE_NUMBERS, _NON_FINITE_NUMBERS],
            [85, 14.7, 0.3],
        )[0]
        return rng.choice(candidates)
    candidates_by_type = {
        BIGINT: [1, 1, 1, 2, 2, 3, 10, -7],
        DATE: _DATES,
        FLAG: [True, False],
        TEXT: _TEXTS.get(column, ["text"]),
    }
    return rng.choice(candidates_by_type[data_type])


def _make_edge_case_rows(
    rng: random.Random, table_name: str, count: int, renames: dict[str, str]
) -> list[dict]:
    """Generate edge-case rows with low-cardinality keys. About half are duplicates or near-duplicates."""
    rows: list[dict] = []
    while len(rows) < count:
        row = {
            f.name: _make_edge_case_value(rng, renames.get(f.name, f.name), f.dataType)
            for f in TABLES[table_name]
        }
        if rows and rng.random() < 0.5:
            changed_columns = rng.choice(
                [
                    [],
                    ["total_amount", "tip_amount"],
                    ["time_pu", "durata_viaggio_secondi"],
                ]
            )
            row = {
                **rng.choice(rows),
                **{
                    column: row[column]
                    for column in ["received_at", *changed_columns]
                    if column in row
                },
            }
        rows.append(row)
    return rows


def _make_corrected_trips(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Generate a corrected snapshot of the first half of 2022 with random deletes, inserts and updates."""
    rows = [
        row
        for row in trips
        if datetime(2022, 1, 1) <= row["received_at"] < datetime(2022, 7, 1)
    ]
    rows = [
        dict(row)
        for row in rows + _make_edge_case_rows(rng, "ready_trips", 100, {})
        if rng.random() < 0.9
    ]
    for row in rows:
        for field in rng.sample(
            TABLES["ready_trips"].fields, rng.choice([0, 0, 0, 1, 3])
        ):
            row[field.name] = _make_edge_case_value(rng, field.name, field.dataType)
    return [{**row, "received_at": datetime(2023, 6, 1)} for row in rows]


def _make_edge_case_lines(rng: random.Random, feed: Feed) -> list[dict]:
    def make_csv_value(field) -> str:
        valid, invalid = _CSV_VALUES[field.dataType]
        if field.name.endswith("_datetime"):
            valid = ["10:00:00", "10:00:00.000", "00:10:07", "8:15"]
        candidates = rng.choices([valid, ["", '""'], invalid], [94, 5, 1])[0]
        return rng.choice(candidates)

    lines = []
    for line_id in range(400):
        record = ",".join(make_csv_value(field) for field in feed.schema)
        text = rng.choices(
            [record, "", record[:40], record + ",", record + ',",",'], [90, 2, 3, 3, 2]
        )[0]
        file_no, line_index = divmod(line_id, 150)
        raw_line = text if line_index else ",".join(feed.schema.names)
        lines.append(
            dict(
                line_id=line_id,
                file_name=f"{file_no}.csv",
                line_no=line_index + 1,
                raw_line=raw_line,
            )
        )
    return lines


def make_zone(
    locationid: int,
    borough: str | None,
    zone_name: str | None,
    vertices: list | None = None,
) -> dict:
    """Build a row of the taxi zone lookup table."""
    boundary = vertices and [
        vertex and {"lon": vertex[0], "lat": vertex[1]} for vertex in vertices
    ]
    return {
        "locationid": locationid,
        "borough": borough,
        "zone_name": zone_name,
        "boundary": boundary,
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small versions of all tables with nulls, ties, boundary times, unusual text and non-finite numbers."""
    rng = random.Random(seed)
    trips = _make_edge_case_rows(rng, "ready_trips", 2_000, {})
    return {
        "ready_trips": trips,
        "green_trips": _make_edge_case_rows(
            rng, "green_trips", 800, dict(GREEN.renames)
        ),
        "yellow_trips": _make_edge_case_rows(
            rng, "yellow_trips", 800, dict(YELLOW.renames)
        ),
        "green_lines": _make_edge_case_lines(rng, GREEN),
        "yellow_lines": _make_edge_case_lines(rng, YELLOW),
        "corrected_trips": _make_corrected_trips(rng, trips),
        "taxi_zones": [
            make_zone(1, "North", "Harbour", [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)]),
            make_zone(2, "Île", "Old Town", [(4, 0), (8, 0), (8, 4), (4, 4)]),
            make_zone(3, "", None, [(3, 3), (7, 7), (7, 3), (3, 7)]),
            make_zone(-7, None, "Old Town", [(0, 0), (9, 9)]),
            make_zone(-8, "North", "Void", [(0, 0), (9, 0), (math.nan, 9)]),
            make_zone(-9, "North", "Void", [(0, 0), (9, 0), (9, 9), None]),
            make_zone(-10, "Unknown", "NA", None),
        ],
    }
