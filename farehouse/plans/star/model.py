"""Star schema model: eight dimension tables and the trip fact table.

Surrogate keys are derived deterministically from natural keys. The fact table therefore needs no dimension lookups,
the keys do not depend on row order or partitioning, and a later delivery never changes the keys of an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    isnotnull,
    lit,
    monotonically_increasing_id,
    month,
    shiftrightunsigned,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from farehouse.functions.clock import extract_hour, extract_minute, time_band
from farehouse.functions.numbers import parse_code, parse_decimal
from farehouse.sources.schemas import (
    BIGINT,
    DOUBLE,
    HANDOFF_SCHEMA,
    INT,
    TEXT,
    build_schema,
)

# Data types of the columns returned by `prepare_trips`.
_TYPES = {
    **{column.name: column.dataType for column in HANDOFF_SCHEMA},
    **dict.fromkeys(
        ("ora_pu", "minuto_pu", "ora_do", "minuto_do", "payment_type"), INT
    ),
    **dict.fromkeys(("fascia_pu", "fascia_do"), TEXT),
    "durata_viaggio_minuti": DOUBLE,
}

UNKNOWN_ID = -1


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Parse hand-off trips: pickup and dropoff hour, minute and time band, payment code and absolute duration."""
    parsed_columns = {
        "payment_type": parse_code(col("payment_type")),
        "durata_viaggio_minuti": F.abs(parse_decimal(col("durata_viaggio_minuti"))),
    }
    time_bands = {}
    for suffix in ("pu", "do"):
        parsed_columns[f"ora_{suffix}"] = extract_hour(col(f"time_{suffix}"))
        parsed_columns[f"minuto_{suffix}"] = extract_minute(col(f"time_{suffix}"))
        time_bands[f"fascia_{suffix}"] = time_band(col(f"ora_{suffix}"))
    return trips.withColumns(parsed_columns).withColumns(time_bands)


def date_id(date: Column) -> Column:
    """Return a ``yyyymmdd`` key. It sorts chronologically, so fact table filters can skip Parquet row groups."""
    date_key = year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)
    return coalesce(date_key, lit(UNKNOWN_ID))


def time_id(hour: Column, minute: Column) -> Column:
    """Return an ``hhmm`` key."""
    return coalesce(hour * 100 + minute, lit(UNKNOWN_ID)).cast("bigint")


def hashed_id(*key: Column) -> Column:
    """Return a non-negative 63-bit hash of the key. Spark's hash skips nulls, so null flags are hashed too."""
    return shiftrightunsigned(xxhash64(*key, *(column.isNull() for column in key)), 1)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table. ``key`` and ``attributes`` map its columns to source columns in the prepared trips."""

    name: str
    id_column: str
    foreign_key: str
    key: Mapping[str, str]
    attributes: Mapping[str, str] = field(default_factory=dict)
    make_id: Callable[..., Column] = hashed_id
    keeps_incomplete_keys: bool = True

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of all key and attribute columns to their source columns."""
        return {**self.key, **self.attributes}

    @property
    def schema(self) -> StructType:
        """Schema of the stored table."""
        return build_schema(
            **{name: _TYPES[source] for name, source in self.columns.items()},
            **{self.id_column: BIGINT},
        )

    def has_complete_key(self) -> Column:
        """Return a predicate that is true when a prepared trip has no nulls in this dimension's natural key."""
        return reduce(and_, map(isnotnull, self.key.values()))

    def member_id(self) -> Column:
        """Return the surrogate key derived from a prepared trip's natural key."""
        return self.make_id(*map(col, self.key.values()))


DATE = Dimension(
    name="dim_data",
    id_column="id_data",
    foreign_key="id_data",
    key={"data": "trip_date"},
    attributes={
        "giorno_mese": "dayofmonthnumber",
        "giorno_settimana": "dayofweek",
        "nome_giorno": "dayname",
        "mese": "fiscalmonthnumber",
        "nome_mese": "fiscalmonthname",
        "trimestre": "fiscalquarter",
        "anno": "fiscalyear",
    },
    make_id=date_id,
)
PICKUP_ZONE = Dimension(
    name="dim_zona_pickup",
    id_column="id_zona_pickup",
    foreign_key="fk_zona_pickup",
    key={"location_id": "pu_location_id", "borough": "pu_borough", "zone": "pu_zone"},
    keeps_incomplete_keys=False,
)
DROPOFF_ZONE = Dimension(
    name="dim_zona_dropoff",
    id_column="id_zona_dropoff",
    foreign_key="fk_zona_dropoff",
    key={"location_id": "do_location_id", "borough": "do_borough", "zone": "do_zone"},
    keeps_incomplete_keys=False,
)
PICKUP_TIME = Dimension(
    name="dim_tempo_pickup",
    id_column="id_tempo_pickup",
    foreign_key="id_tempo_pickup",
    key={"ora_pu": "ora_pu", "minuto_pu": "minuto_pu"},
    attributes={"fascia_pu": "fascia_pu"},
    make_id=time_id,
)
DROPOFF_TIME = Dimension(
    name="dim_tempo_dropoff",
    id_column="id_tempo_dropoff",
    foreign_key="id_tempo_dropoff",
    key={"ora_do": "ora_do", "minuto_do": "minuto_do"},
    attributes={"fascia_do": "fascia_do"},
    make_id=time_id,
)
TAXI = Dimension(
    name="dim_taxi",
    id_column="id_taxi",
    foreign_key="id_taxi",
    key={"taxi_color": "taxicolor", "trip_type": "trip_type"},
)
VENDOR = Dimension(
    name="dim_fornitore",
    id_column="id_fornitore",
    foreign_key="id_fornitore",
    key={"vendor_code": "vendorid"},
)
PAYMENT = Dimension(
    name="dim_pagamento",
    id_column="id_pagamento",
    foreign_key="id_pagamento",
    key={"payment_type": "payment_type"},
)

DIMENSIONS = (
    DATE,
    PICKUP_ZONE,
    DROPOFF_ZONE,
    PICKUP_TIME,
    DROPOFF_TIME,
    TAXI,
    VENDOR,
    PAYMENT,
)

# Schema of the wide table that holds the members of all dimensions, using the source trip column names.
MEMBERS_SCHEMA = build_schema(
    dimension=TEXT,
    id=BIGINT,
    **{source: _TYPES[source] for dim in DIMENSIONS for source in dim.columns.values()},
)

FACT_TABLE = "fatt_corsa_taxi"
TRIP_ID_COLUMNS = ("id_corsa", "id_originale")
MEASURES = (
    "passenger_count",
    "trip_distance",
    "durata_viaggio_secondi",
    "durata_viaggio_minuti",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "total_amount",
)
FACT_SCHEMA = build_schema(
    **dict.fromkeys(TRIP_ID_COLUMNS, BIGINT),
    **{dimension.foreign_key: BIGINT for dimension in DIMENSIONS},
    **{measure: _TYPES[measure] for measure in MEASURES},
)


def build_fact_rows(
    prepared_df: DataFrame, first_id: int = 0, match_nulls: bool = False
) -> DataFrame:
    """Build one fact row per prepared trip, without a shuffle or join.

    A null anywhere in a natural key produces a null foreign key or, with ``match_nulls``, the id of the member with
    the same nulls. Both trip ids encode the row's input partition and its position within it, offset by ``first_id``:
    they are unique but not consecutive.
    """

    def build_foreign_key(dimension: Dimension) -> Column:
        return when(
            dimension.has_complete_key() | match_nulls, dimension.member_id()
        ).alias(dimension.foreign_key)

    return prepared_df.withColumn(
        "id_originale", monotonically_increasing_id() + first_id
    ).select(
        col("id_originale").alias("id_corsa"),
        "id_originale",
        *map(build_foreign_key, DIMENSIONS),
        *MEASURES,
    )
