"""Compare mart measures across join variants, duration conventions and star schema snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from farehouse.functions.clock import SECONDS_PER_MINUTE
from farehouse.functions.trips import ride_seconds
from farehouse.operators.projection import union_all
from farehouse.plans.marts.batch import to_long_format
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS, SIMPLE_MARTS, Mart
from farehouse.plans.star.model import TAXI
from farehouse.plans.star.store import Star, current_star


def _pivot_mart_measures(**sides: tuple[Star, Mapping[int, Mart]]) -> DataFrame:
    """Pivot marts 1 to 5 to one row per group and one measure column per side, null where a side has no value."""
    measures = union_all(
        to_long_format(marts[number], marts[number].query(star)).withColumnRenamed(
            "measure", name
        )
        for name, (star, marts) in sides.items()
        for number in SIMPLE_MARTS
    )
    return measures.groupBy("mart", "group_value").agg(
        *(F.max(name).alias(name) for name in sides)
    )


def compare_mart_variants(star: Star) -> DataFrame:
    """Return both variants' measures and their difference (``gap``) for each group of marts 1 to 5.

    The strict variant drops trips with no dimension match; the left join variant drops those with no positive duration.
    """
    measures = _pivot_mart_measures(
        strict_measure=(star, MARTS), left_measure=(star, LEFT_MARTS)
    )
    return measures.withColumn("gap", col("left_measure") - col("strict_measure"))


def compare_mart_snapshots(earlier: Star, later: Star) -> DataFrame:
    """Return both snapshots' measures and their difference (``revision``) for each group of marts 1 to 5."""
    measures = _pivot_mart_measures(
        earlier_measure=(earlier, MARTS), later_measure=(later, MARTS)
    )
    return measures.withColumn(
        "revision", col("later_measure") - col("earlier_measure")
    )


def measure_overnight_bias(star: Star) -> DataFrame:
    """Compare mart 3's mean duration in minutes per color with the mean corrected for trips that cross midnight."""
    minutes = col("durata_viaggio_minuti")
    is_overnight = col("durata_viaggio_secondi") < 0
    subtotals = (
        star.fact()
        .where(minutes.isNotNull())
        .groupBy(TAXI.foreign_key)
        .agg(
            count("*").alias("trips"),
            count_if(is_overnight).alias("overnight"),
            F.sum(minutes).alias("minutes"),
            F.sum(
                when(is_overnight, ride_seconds() / SECONDS_PER_MINUTE).otherwise(
                    minutes
                )
            ).alias("true_minutes"),
        )
    )
    return (
        star.label(subtotals, TAXI, "inner", taxi_color="taxi_color")
        .groupBy("taxi_color")
        .agg(
            F.sum("trips").alias("timed_trips"),
            F.sum("overnight").alias("overnight_trips"),
            (F.sum("minutes") / F.sum("trips")).alias("media_durata"),
            (F.sum("true_minutes") / F.sum("trips")).alias("true_mean_minutes"),
        )
    )


def mart_variant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strict and left join variants of marts 1 to 5 to explain why their exports differ."""
    return compare_mart_variants(current_star(spark, data_dir))


def overnight_bias_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much mart 3 overstates duration by counting a trip that crosses midnight as almost a full day."""
    return measure_overnight_bias(current_star(spark, data_dir))
