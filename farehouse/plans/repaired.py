"""A second warehouse built from deduplicated, non-refunded trips with corrected labels and durations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    rank,
    row_number,
    struct,
    trim,
    when,
)

from farehouse.functions.calendar import calendar_columns
from farehouse.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, second_of_day
from farehouse.functions.numbers import parse_code
from farehouse.functions.trips import TRIP_KEY_COLUMNS
from farehouse.operators.dealing import aggregate_by_key, split_hot_keys
from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import with_columns_computed_once, repeat_rows
from farehouse.plans.incremental.restatements import PRECEDENCE_COLUMNS
from farehouse.plans.marts.batch import run_marts
from farehouse.plans.marts.definitions import MARTS, Mean
from farehouse.plans.star.store import build_star
from farehouse.sources.schemas import HANDOFF_SCHEMA
from farehouse.sources.tables import read_trips, read_zones
from farehouse.sources.workspace import (
    delete_materialized,
    materialize,
    new_folder_path,
    store_table,
)

COLORS = ("Green", "Yellow")

_MART_6 = replace(
    MARTS[6],
    measures={**MARTS[6].measures, "media_durata": Mean("durata_viaggio_minuti")},
)


def _is_refund() -> Column:
    return coalesce(col("total_amount") < 0, lit(False))


def _version_precedence() -> list[Column]:
    """Return the sort key for a trip's versions. The highest takes precedence, and only exact duplicates tie."""
    tiebreakers = [
        name
        for name in HANDOFF_SCHEMA.names
        if name not in (*TRIP_KEY_COLUMNS, *PRECEDENCE_COLUMNS)
    ]
    return [
        *map(col, PRECEDENCE_COLUMNS),
        parse_code(col("payment_type")).alias("code"),
        *map(col, tiebreakers),
    ]


def _exclusion_reason(is_superseded: Column, is_refunded: Column) -> Column:
    return (
        when(_is_refund(), "refund")
        .when(is_superseded, "superseded")
        .when(is_refunded, "refunded")
    )


def _flag_exclusions_by_sort(trips: DataFrame) -> DataFrame:
    """Assign exclusion reasons by ranking each trip's rows over a window, highest precedence first."""
    trip_window = Window.partitionBy(*TRIP_KEY_COLUMNS)
    total = col("total_amount")
    ranking_window = trip_window.orderBy(
        _is_refund(), *map(desc, _version_precedence())
    ).rowsBetween(Window.unboundedPreceding, 0)
    window_functions = {"place": row_number(), "rank": rank(), "charge": first(total)}
    ranked = trips.withColumns(
        {
            name: function.over(ranking_window)
            for name, function in window_functions.items()
        }
    )
    is_refunded = bool_or(_is_refund() & (-total == col("charge"))).over(trip_window)
    reason = _exclusion_reason(col("rank") > 1, is_refunded).when(
        col("place") > 1, "copy"
    )
    return ranked.select(
        *trips.columns, lit(1).cast("bigint").alias("copies"), reason.alias("reason")
    )


def _flag_exclusions_by_join(distinct_trips: DataFrame) -> DataFrame:
    """Assign exclusion reasons by joining per-trip aggregates back, so a trip's rows need not share a partition."""
    precedence = struct(*_version_precedence())
    keyed_trips = distinct_trips.withColumn("trip", struct(*TRIP_KEY_COLUMNS))
    latest_versions = (
        keyed_trips.where(~_is_refund())
        .groupBy("trip")
        .agg(F.max(precedence).alias("winner"))
    )
    latest_versions = latest_versions.withColumn("charge", col("winner.total_amount"))
    refunds = keyed_trips.where(_is_refund()).select(
        "trip", (-col("total_amount")).alias("charge")
    )
    trip_statuses = latest_versions.join(
        refunds.distinct().withColumn("refunded", lit(True)), ["trip", "charge"], "left"
    )
    reason = _exclusion_reason(precedence != col("winner"), col("refunded"))
    return lookup_join(keyed_trips, trip_statuses, ["trip"], "left").select(
        *distinct_trips.columns, reason.alias("reason")
    )


def flag_excluded_rows(trips: DataFrame) -> DataFrame:
    """Materialize trip rows with an exclusion ``reason``: refund, superseded, refunded, copy, or null if included.

    The latest version of a trip takes precedence, as in the current trips table. Ties are broken deterministically by
    the highest payment code, then the remaining columns. Rows are shuffled once, by trip key. Hot keys with too many
    rows for one task are aggregated and joined instead; ``copies`` is the number of input rows per output row.
    """
    regular_trips, hot_key_trips = split_hot_keys(trips, TRIP_KEY_COLUMNS)
    if hot_key_trips is None:
        return materialize(_flag_exclusions_by_sort(regular_trips), "judged-trips")
    distinct_trips = materialize(
        aggregate_by_key(hot_key_trips, trips.columns, count("*").alias("copies")),
        "distinct-trips",
    )
    flagged = materialize(
        _flag_exclusions_by_sort(regular_trips).unionByName(
            _flag_exclusions_by_join(distinct_trips)
        ),
        "judged-trips",
    )
    delete_materialized(distinct_trips)
    return flagged


def _normalise_color() -> Column:
    return coalesce(
        *(when(lower(trim("taxicolor")) == color.lower(), color) for color in COLORS)
    )


def repair_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace zone labels from the lookup table, normalise the color, and recompute calendar columns and durations."""
    for prefix in ("pu", "do"):
        labels = zones.select("locationid", "borough", "zone_name")
        labels = labels.toDF(
            f"{prefix}_location_id", f"{prefix}_borough", f"{prefix}_zone"
        )
        trips = trips.drop(*labels.columns[1:]).join(labels, labels.columns[0], "left")
    elapsed = pmod(
        col("dropoff_clock") - col("pickup_clock"), lit(SECONDS_PER_DAY)
    ).cast("bigint")
    duration_seconds = when(isnotnull("trip_date"), elapsed)
    repaired_columns = {
        **calendar_columns(col("trip_date")),
        "taxicolor": _normalise_color(),
        "durata_viaggio_secondi": duration_seconds,
        "durata_viaggio_minuti": (duration_seconds / SECONDS_PER_MINUTE).cast("string"),
    }
    time_columns = {
        "pickup_clock": second_of_day(col("time_pu")),
        "dropoff_clock": second_of_day(col("time_do")),
    }
    return (
        with_columns_computed_once(trips, **time_columns)
        .withColumns(repaired_columns)
        .select(*HANDOFF_SCHEMA.names)
    )


def load_repaired_warehouse(
    trips: DataFrame, zones: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``star/``, ``marts/`` and ``left_out/`` in ``folder`` and return mart 6 with mean duration in minutes.

    Every input row goes either to the fact table or to ``left_out`` with its exclusion reason. Every fact matches a
    member of each dimension, with null attributes if necessary, so no mart drops a trip.
    """
    flagged = flag_excluded_rows(trips)
    is_included = isnull("reason")
    excluded = repeat_rows(flagged, col("copies") - is_included.cast("int")).fillna(
        "copy", ["reason"]
    )
    store_table(excluded.drop("copies"), f"{folder}/left_out")
    star = build_star(
        repair_trips(flagged.where(is_included), zones),
        f"{folder}/star",
        columnar=False,
        match_nulls=True,
    )
    delete_materialized(flagged)
    marts = list({**MARTS, 6: _MART_6}.values())
    runs = run_marts(
        trips.sparkSession, lambda: star, marts, f"{folder}/marts", incremental=True
    )
    return [run.result() for run in runs][-1]


def repaired_trips_to_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a star schema and all six marts from repaired trips, record every excluded row, and return mart 6."""
    folder = f"{output_dir or new_folder_path(spark, 'warehouse')}/repaired"
    return load_repaired_warehouse(
        read_trips(spark, data_dir), read_zones(spark, data_dir), folder
    )
