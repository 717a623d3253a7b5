"""Data quality checks on amounts: mismatched totals, unmatched refunds and double-counted revenue."""

from __future__ import annotations

from functools import reduce
from operator import and_, sub

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from farehouse.functions.numbers import is_finite
from farehouse.functions.trips import TRIP_KEY_COLUMNS, trip_month
from farehouse.sources.tables import read_trips

AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# A total may differ from the sum of its components by one cent. Differences are rounded to remove floating-point noise.
AMOUNT_TOLERANCE = 0.01
_DIFF_DECIMAL_PLACES = 6


def summarise_total_mismatches(trips: DataFrame) -> DataFrame:
    """Count total, checked (all amounts finite) and mismatched trips per vendor and month, and sum the mismatches."""
    amounts = [col(name) for name in ("total_amount", *AMOUNT_COMPONENTS)]
    abs_diff = when(reduce(and_, map(is_finite, amounts)), F.abs(reduce(sub, amounts)))
    # Rounding is expensive and cannot push a difference over the tolerance, so skip it for the many rows within it.
    rounded_diff = when(
        col("gap") > AMOUNT_TOLERANCE, F.round("gap", _DIFF_DECIMAL_PLACES)
    ).otherwise(col("gap"))
    is_mismatch = col("gap") > AMOUNT_TOLERANCE
    return (
        trips.withColumn("gap", abs_diff)
        .withColumn("gap", rounded_diff)
        .groupBy("vendorid", trip_month())
        .agg(
            count("*").alias("trips"),
            count("gap").alias("checked"),
            count_if(is_mismatch).alias("mismatched"),
            F.sum(when(is_mismatch, col("gap")).otherwise(0.0)).alias("gap_amount"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count refunds, charges, and matched and unmatched refunds per refunded trip and amount.

    Each charge can be reversed only once, so counting both signs in one aggregation avoids a self-join.
    """
    total = col("total_amount")
    return (
        trips.where(is_finite(total) & (total != 0))
        .groupBy(*TRIP_KEY_COLUMNS, F.abs(total).alias("amount"))
        .agg(count_if(total < 0).alias("refunds"), count_if(total > 0).alias("charges"))
        .where(col("refunds") > 0)
        .withColumn("matched", least("refunds", "charges"))
        .withColumn("unmatched_refunds", col("refunds") - col("matched"))
    )


def reconcile_revenue(trips: DataFrame) -> DataFrame:
    """Break down the monthly count and sum of finite totals into current trips, superseded rows and refunds.

    A trip's latest received charge is current, with ties broken by highest amount; duplicates and earlier charges are
    superseded. The marts include all three categories, so they overstate revenue by ``superseded_amount``.
    """
    total = col("total_amount")
    is_refund = total < 0
    per_trip = (
        trips.where(is_finite(total))
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(
            count("*").alias("all_rows"),
            F.sum(total).alias("all_amount"),
            count_if(is_refund).alias("refund_rows"),
            F.sum(least(total, lit(0.0))).alias("refund_amount"),
            F.sum(greatest(total, lit(0.0))).alias("charged"),
            F.max(when(~is_refund, struct("received_at", total)))["total_amount"].alias(
                "current"
            ),
        )
    )
    current_amount = coalesce("current", lit(0.0))
    return per_trip.groupBy(trip_month()).agg(
        F.sum("all_rows").alias("all_rows"),
        count("current").alias("current_trips"),
        (F.sum("all_rows") - count("current") - F.sum("refund_rows")).alias(
            "superseded_rows"
        ),
        F.sum("refund_rows").alias("refund_rows"),
        F.sum("all_amount").alias("all_amount"),
        F.sum(current_amount).alias("current_amount"),
        F.sum(col("charged") - current_amount).alias("superseded_amount"),
        F.sum("refund_amount").alias("refund_amount"),
    )


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how often, and by how much, each vendor's totals differ from the sum of their components."""
    return summarise_total_mismatches(read_trips(spark, data_dir))


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net refunds against the charges they reverse and report unmatched refunds."""
    return match_refunds(read_trips(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the marts' monthly revenue into current, superseded and refunded amounts."""
    return reconcile_revenue(read_trips(spark, data_dir))
