"""Trip-level predictions.

Each ``train_...`` function saves a model, which the matching ``predict_...`` function can later use to score a batch
or streaming DataFrame. The entry points train on trips dated before a cutoff and score the held-out trips.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    cos,
    exp,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    sin,
    when,
)

from farehouse.functions.calendar import weekday
from farehouse.functions.clock import (
    SECONDS_PER_DAY,
    as_timestamp,
    extract_hour,
    time_band,
)
from farehouse.functions.numbers import is_finite
from farehouse.functions.trips import ROUTE_COLUMNS, pickup_timestamp, ride_seconds
from farehouse.operators.projection import with_columns_computed_once
from farehouse.plans.models.learners import Classifier, Regression
from farehouse.plans.models.tariff import LONGEST_RIDE, is_plausible_ride
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import new_folder_path

TRAIN_BEFORE = date(2022, 7, 1)

HAILED, BOOKED = "1", "2"

# The duration model learns a correction to this heuristic baseline and falls back to it without training data.
_BOARDING_SECONDS, _SECONDS_PER_MILE = 60, 300
_DAILY_HARMONICS = 5


def _prepare_timed_rides(trips: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        trips.where(is_plausible_ride()), pickup=pickup_timestamp()
    ).where(isnotnull("pickup"))


def _baseline_ride_seconds() -> Column:
    return _BOARDING_SECONDS + _SECONDS_PER_MILE * col("trip_distance")


def _ride_model(path: str) -> Regression:
    angle = pmod("pickup", lit(SECONDS_PER_DAY)) * (math.tau / SECONDS_PER_DAY)
    numeric_features = {
        f"distance_{power}": log1p("trip_distance") ** power for power in (1, 2)
    }
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        numeric_features |= {
            f"sin_{harmonic}": sin(angle * harmonic),
            f"cos_{harmonic}": cos(angle * harmonic),
        }
    categorical_features = {
        name: col(name) for name in (*ROUTE_COLUMNS, "taxicolor")
    } | {"weekday": weekday(col("trip_date"))}
    return Regression(path, numeric_features, categorical_features)


def train_ride_duration_model(trips: DataFrame, model_path: str) -> None:
    """Train a ride duration model on plausible trips, using distance, zones, color and pickup time.

    Log duration is modelled as the sum of a quadratic in log distance, Fourier terms for the daily congestion cycle,
    and a coefficient for each zone, color and weekday.
    """
    _ride_model(model_path).train(
        _prepare_timed_rides(trips), log(ride_seconds() / _baseline_ride_seconds())
    )


def predict_ride_seconds(trips: DataFrame, model_path: str) -> DataFrame:
    """Score plausible trips with a saved model and return their actual and predicted durations."""
    scored_df = _ride_model(model_path).score(_prepare_timed_rides(trips), "correction")
    predicted_seconds = _baseline_ride_seconds() * exp("correction")
    return scored_df.select(
        as_timestamp(col("pickup")).alias("pickup_at"),
        *ROUTE_COLUMNS,
        "trip_distance",
        ride_seconds().alias("ride_seconds"),
        greatest(lit(1.0), least(predicted_seconds, lit(LONGEST_RIDE))).alias(
            "predicted_seconds"
        ),
    )


def _prepare_paid_trips(trips: DataFrame) -> DataFrame:
    fare = col("fare_amount")
    tip = col("tip_amount")
    return trips.where(
        is_finite(fare) & (fare > 0) & is_finite(tip) & (tip >= 0)
    ).withColumn("tipped", tip > 0)


def _tip_model(path: str) -> Classifier:
    categorical_features = {
        **{name: col(name) for name in ("pu_location_id", "pu_borough", "taxicolor")},
        "band": time_band(extract_hour(col("time_pu"))),
        "fare_step": floor(2 * log2("fare_amount")),
    }
    return Classifier(path, categorical_features)


def train_tip_model(trips: DataFrame, model_path: str) -> None:
    """Train a classifier for whether a paid trip has a recorded tip, using pickup location, time, color and fare.

    Payment type and total amount are excluded to avoid target leakage.
    """
    _tip_model(model_path).train(_prepare_paid_trips(trips), col("tipped"))


def predict_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Score paid trips with a saved model and return their ``tipped`` label and predicted tip probability."""
    scored_df = _tip_model(model_path).score(
        _prepare_paid_trips(trips), "tip_probability"
    )
    return scored_df.select(
        "trip_date",
        "time_pu",
        *ROUTE_COLUMNS,
        "fare_amount",
        "tipped",
        "tip_probability",
    )


def _has_known_trip_type() -> Column:
    return col("trip_type").isin(HAILED, BOOKED)


def _trip_type_model(path: str) -> Classifier:
    categorical_features = {
        **{
            f"no_{name}": col(name) == 0
            for name in ("mta_tax", "improvement_surcharge", "extra")
        },
        **{name: col(name) for name in ("taxicolor", "pu_borough")},
        "whole_fare": col("fare_amount") % 1 == 0,
    }
    return Classifier(path, categorical_features)


def train_trip_type_model(trips: DataFrame, model_path: str) -> None:
    """Train a classifier to distinguish booked from hailed trips.

    Booked rides usually have a negotiated price, indicated by a whole-number fare and zero surcharges.
    """
    _trip_type_model(model_path).train(
        trips.where(_has_known_trip_type()), col("trip_type") == BOOKED
    )


def predict_trip_types(trips: DataFrame, model_path: str) -> DataFrame:
    """Score trips with a saved model and return their recorded type, if any, and predicted type."""
    scored_df = _trip_type_model(model_path).score(trips, "booked_chance")
    predicted_type = when(col("booked_chance") > 0.5, BOOKED).otherwise(HAILED)
    return scored_df.select(
        "trip_date",
        "time_pu",
        "taxicolor",
        *ROUTE_COLUMNS,
        "trip_type",
        predicted_type.alias("predicted_type"),
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train a ride duration model on distance, zones and pickup time, then score trips on or after ``cutoff``."""
    model_path = f"{output_dir or new_folder_path(spark, 'models')}/ride_time_model"
    trips = read_trips(spark, data_dir)
    is_before_cutoff = col("trip_date") < cutoff
    train_ride_duration_model(trips.where(is_before_cutoff), model_path)
    return predict_ride_seconds(trips.where(~is_before_cutoff), model_path)


def tip_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train a classifier for recorded tips without using payment type, then score trips on or after ``cutoff``."""
    model_path = f"{output_dir or new_folder_path(spark, 'models')}/tip_model"
    trips = read_trips(spark, data_dir)
    is_before_cutoff = col("trip_date") < cutoff
    train_tip_model(trips.where(is_before_cutoff), model_path)
    return predict_tips(trips.where(~is_before_cutoff), model_path)


def trip_type_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAIN_BEFORE,
) -> DataFrame:
    """Impute missing trip types, which cause trips to be dropped from marts 3 and 6.

    Labelled trips held out from training are also scored, for validation.
    """
    model_path = f"{output_dir or new_folder_path(spark, 'models')}/trip_type_model"
    trips = read_trips(spark, data_dir)
    is_before_cutoff = isnotnull("trip_date") & (col("trip_date") < cutoff)
    train_trip_type_model(trips.where(is_before_cutoff), model_path)
    return predict_trip_types(
        trips.where(isnull("trip_type") | (_has_known_trip_type() & ~is_before_cutoff)),
        model_path,
    )
