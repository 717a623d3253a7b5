"""Score each trip by its deviation from its peer groups, to detect anomalies that the zero-duration rule misses."""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    rint,
    sqrt,
    stack,
    try_divide,
    when,
    xxhash64,
)

from farehouse.functions.clock import SECONDS_PER_MINUTE, extract_hour
from farehouse.functions.numbers import is_finite, parse_code
from farehouse.functions.trips import TRIP_KEY_COLUMNS, ROUTE_COLUMNS, ride_seconds
from farehouse.operators.lookup import lookup_join
from farehouse.operators.projection import with_columns_computed_once
from farehouse.operators.quantiles import cumulative_histogram, quantile
from farehouse.plans.quality.amounts import AMOUNT_COMPONENTS
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import materialize

# Trips scoring at or above this threshold are flagged as suspicious.
ANOMALY_THRESHOLD = 6.0

# Smaller peer groups fall back to the global baseline.
_MIN_PEER_GROUP_SIZE = 20

# Signals are binned in steps of about 2% to bound their cardinality.
_BINS_PER_LOG_UNIT = 50
_MIN_SPREAD = 0.1 * _BINS_PER_LOG_UNIT
_IQR_IN_SIGMAS = 1.349

_BASELINE_COLUMNS = ("median", "spread")
_OUTPUT_COLUMNS = (
    *TRIP_KEY_COLUMNS,
    "trip_distance",
    "ride_seconds",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


class Signal(NamedTuple):
    """A log-scaled trip metric and the columns that define its peer group."""

    value: Column
    peers: tuple[Column, ...]


def _build_signals() -> dict[str, Signal]:
    # asinh acts as a log transform that is also defined for zero and negative values.
    miles = asinh("trip_distance")
    minutes = asinh(col("ride_seconds") / SECONDS_PER_MINUTE)
    fare = asinh("fare_amount")
    distance_bin = floor(miles * 4)
    component_sum = reduce(add, map(col, AMOUNT_COMPONENTS))
    return {
        "distance for the route": Signal(miles, tuple(map(col, ROUTE_COLUMNS))),
        "duration for distance and hour": Signal(
            minutes, (distance_bin, extract_hour(col("time_pu")))
        ),
        "fare for the distance": Signal(fare, (distance_bin, col("taxicolor"))),
        "tip for the fare": Signal(
            asinh(try_divide("tip_amount", "fare_amount")),
            (parse_code(col("payment_type")),),
        ),
        "total for its components": Signal(
            asinh("total_amount") - asinh(component_sum), (col("vendorid"),)
        ),
    }


def _compute_peer_baselines(signals_df: DataFrame, signal_count: int) -> DataFrame:
    """Compute the median and robust spread per signal and sufficiently large peer group.

    A null ``peers`` value marks the global baseline over all trips.
    """
    stack_args = [
        column
        for i in range(signal_count)
        for column in (lit(i), f"peers_{i}", f"value_{i}")
    ]
    counts = (
        signals_df.select(
            stack(lit(signal_count), *stack_args).alias("signal", "peers", "value")
        )
        .groupBy("signal", "peers", "value")
        .count()
        .withColumn("peers", explode(array("peers", lit(None))))
    )
    spread = (quantile("value", 75) - quantile("value", 25)) / _IQR_IN_SIGMAS
    return (
        cumulative_histogram(counts, ["signal", "peers"], "value", weight="count")
        .where(isnull("peers") | (col("overall") >= _MIN_PEER_GROUP_SIZE))
        .groupBy("signal", "peers")
        .agg(
            quantile("value", 50).alias("median"),
            greatest(spread, lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip with its ``anomaly_score``, largest contributor (``main_signal``) and ``suspicious`` flag.

    Each signal is converted to a robust z-score against the trip's peer group, and the anomaly score is the L2 norm
    of those z-scores. Medians and quartiles are used so that the outliers being detected do not skew the baselines.
    Signals with missing inputs are excluded from the score and counted in ``missing_signals``.
    """
    signals, signal_cols = _build_signals(), {}
    for i, (value, peer_keys) in enumerate(signals.values()):
        signal_cols[f"value_{i}"] = when(
            is_finite(value), rint(value * _BINS_PER_LOG_UNIT)
        )
        signal_cols[f"peers_{i}"] = xxhash64(*peer_keys, *map(isnull, peer_keys))
    signals_df = with_columns_computed_once(
        trips.withColumn("ride_seconds", ride_seconds()), **signal_cols
    ).select(*_OUTPUT_COLUMNS, *signal_cols)
    baselines = materialize(_compute_peer_baselines(signals_df, len(signals)), "norms")
    # Only one row per signal is collected to the driver.
    global_baselines = {
        (row.signal, name): row[name]
        for row in baselines.where(isnull("peers")).collect()
        for name in _BASELINE_COLUMNS
    }

    deviations = []
    for i in range(len(signals)):
        signal_baselines = (
            baselines.where(col("signal") == i)
            .drop("signal")
            .toDF(f"peers_{i}", f"median_{i}", f"spread_{i}")
        )
        signals_df = lookup_join(signals_df, signal_baselines, [f"peers_{i}"], "left")
        median, spread = (
            coalesce(f"{name}_{i}", lit(global_baselines.get((i, name))))
            for name in _BASELINE_COLUMNS
        )
        deviations.append(F.abs(col(f"value_{i}") - median) / spread)

    deviation_cols = [col("deviations")[i] for i in range(len(signals))]
    score = sqrt(
        reduce(
            add,
            (coalesce(deviation * deviation, lit(0.0)) for deviation in deviation_cols),
        )
    )
    main_signal_position = array_position("deviations", array_max("deviations")).cast(
        "int"
    )
    return signals_df.withColumn("deviations", array(*deviations)).select(
        *_OUTPUT_COLUMNS,
        score.alias("anomaly_score"),
        element_at(lit(list(signals)), main_signal_position).alias("main_signal"),
        reduce(
            add, (deviation.isNull().cast("int") for deviation in deviation_cols)
        ).alias("missing_signals"),
        (score >= ANOMALY_THRESHOLD).alias("suspicious"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its route, time, distance, duration and amounts."""
    return score_anomalies(read_trips(spark, data_dir))
