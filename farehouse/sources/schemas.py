"""Explicit schemas for the feeds, the hand-off file and the zone lookup table. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable fields with the given names and types."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in types.items()),
        ]
    )


@dataclass(frozen=True)
class Feed:
    """A source feed's schema and the mapping from its column names to the hand-off names, where they differ."""

    name: str
    schema: StructType
    renames: Mapping[str, str]


GREEN = Feed(
    name="green",
    schema=build_schema(
        vendorid=BIGINT,
        pickup_datetime=TEXT,
        dropoff_datetime=TEXT,
        store_and_fwd_flag=FLAG,
        rate_code=BIGINT,
        pickup_longitude=DOUBLE,
        pickup_latitude=DOUBLE,
        dropoff_longitude=DOUBLE,
        dropoff_latitude=DOUBLE,
        passenger_count=BIGINT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        ehail_fee=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=BIGINT,
        trip_type=BIGINT,
        taxicolor=TEXT,
        trip_date=DATE,
        pulocationid=BIGINT,
        pickup_borough=TEXT,
        pickup_zone=TEXT,
        dolocationid=BIGINT,
        dropoff_borough=TEXT,
        dropoff_zone=TEXT,
    ),
    renames={
        "pickup_datetime": "time_pu",
        "dropoff_datetime": "time_do",
        "pulocationid": "pu_location_id",
        "pickup_borough": "pu_borough",
        "pickup_zone": "pu_zone",
        "dolocationid": "do_location_id",
        "dropoff_borough": "do_borough",
        "dropoff_zone": "do_zone",
    },
)

YELLOW = Feed(
    name="yellow",
    schema=build_schema(
        vendorid=DOUBLE,
        lpep_pickup_datetime=TEXT,
        lpep_dropoff_datetime=TEXT,
        store_and_fwd_flag=FLAG,
        ratecodeid=BIGINT,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        passenger_count=DOUBLE,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=DOUBLE,
        trip_type=DOUBLE,
        locationid_x=BIGINT,
        borough_do=TEXT,
        zone_do=TEXT,
        service_zone_do=TEXT,
        locationid_y=BIGINT,
        borough_pu=TEXT,
        zone_pu=TEXT,
        service_zone_pu=TEXT,
        trip_date=DATE,
        fiscalyear=BIGINT,
        fiscalquarter=BIGINT,
        fiscalmonthnumber=BIGINT,
        fiscalmonthofquarter=BIGINT,
        fiscalweekofyear=BIGINT,
        dayofweek=BIGINT,
        fiscalmonthname=TEXT,
        fiscalmonthyear=TEXT,
        fiscalquarteryear=BIGINT,
        dayofmonthnumber=BIGINT,
        dayname=TEXT,
        taxicolor=TEXT,
    ),
    renames={
        "lpep_pickup_datetime": "time_pu",
        "lpep_dropoff_datetime": "time_do",
        "pulocationid": "pu_location_id",
        "borough_pu": "pu_borough",
        "zone_pu": "pu_zone",
        "dolocationid": "do_location_id",
        "borough_do": "do_borough",
        "zone_do": "do_zone",
    },
)

FEEDS = (GREEN, YELLOW)

# Alternative header names in source files (lowercase), mapped to their canonical column names.
HEADER_ALIASES = {"date": "trip_date"}

# The 32 hand-off columns, typed as the star schema build reads them. The minutes column uses a decimal comma.
HANDOFF_SCHEMA = build_schema(
    store_and_fwd_flag=TEXT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    payment_type=TEXT,
    trip_type=TEXT,
    taxicolor=TEXT,
    trip_date=DATE,
    pu_location_id=BIGINT,
    pu_borough=TEXT,
    pu_zone=TEXT,
    do_location_id=BIGINT,
    do_borough=TEXT,
    do_zone=TEXT,
    fiscalyear=BIGINT,
    fiscalquarter=BIGINT,
    fiscalmonthnumber=BIGINT,
    dayofweek=BIGINT,
    dayname=TEXT,
    fiscalmonthname=TEXT,
    dayofmonthnumber=BIGINT,
    vendorid=BIGINT,
    time_pu=TEXT,
    time_do=TEXT,
    durata_viaggio_secondi=BIGINT,
    durata_viaggio_minuti=TEXT,
)

# Output of the cleaning job before CSV serialization, including each trip's target sink.
ROUTED_SCHEMA = build_schema(
    **{field.name: field.dataType for field in HANDOFF_SCHEMA}
    | {
        "pu_location_id": TEXT,
        "do_location_id": TEXT,
        "durata_viaggio_minuti": DOUBLE,
        "sink": TEXT,
    }
)

LINES_SCHEMA = build_schema(
    line_id=BIGINT, file_name=TEXT, line_no=BIGINT, raw_line=TEXT
)

ZONES_SCHEMA = build_schema(
    locationid=BIGINT,
    borough=TEXT,
    zone_name=TEXT,
    service_zone=TEXT,
    boundary=ArrayType(build_schema(lon=DOUBLE, lat=DOUBLE)),
)
