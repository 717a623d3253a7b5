"""Check a stored star schema's referential integrity and report what the marts drop due to null foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from farehouse.operators.projection import union_all
from farehouse.plans.star.model import DATE, DIMENSIONS, FACT_TABLE, Dimension
from farehouse.plans.star.store import Star, current_star

# Label columns that identify a dimension member in reports.
_SHOWN_COLUMNS = 3
_SHOWN_OF_DATE = ("data", "nome_mese", "anno")


def _aggregate_foreign_key_usage(star: Star) -> DataFrame:
    """Aggregate ``trips`` and ``amount`` by dimension ``position`` and ``id`` in a single fact table scan."""
    foreign_keys = array(*(dim.foreign_key for dim in DIMENSIONS))
    return (
        star.fact()
        .select(posexplode(foreign_keys).alias("position", "id"), "total_amount")
        .groupBy("position", "id")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    )


def _match_usage_to_members(star: Star) -> DataFrame:
    """Return each id's usage and the number of members with that id (``holders``). Empty dimensions are included."""
    members = (
        star.dimension(dim)
        .select(lit(position), dim.id_column, lit(1))
        .toDF("position", "id", "member")
        for position, dim in enumerate(DIMENSIONS)
    )
    placeholders = star.spark.range(len(DIMENSIONS), numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    return (
        union_all([_aggregate_foreign_key_usage(star), *members, placeholders])
        .groupBy("position", "id")
        .agg(
            count("member").alias("holders"),
            coalesce(F.sum("trips"), lit(0)).alias("trips"),
            F.sum("amount").alias("amount"),
        )
    )


def _dimension_name() -> Column:
    return lit([dim.name for dim in DIMENSIONS])[col("position")]


def summarise_member_usage(star: Star) -> DataFrame:
    """Return each dimension member's labels, trip count and total amount, plus a total row for the fact table."""

    def select_member_labels(position: int, dimension: Dimension) -> DataFrame:
        columns = _SHOWN_OF_DATE if dimension is DATE else dimension.columns
        string_values = array(*(col(name).cast("string") for name in columns))
        labels = (
            get(string_values, n).alias(f"member_{n + 1}")
            for n in range(_SHOWN_COLUMNS)
        )
        join_keys = lit(position).alias("position"), col(dimension.id_column).alias(
            "id"
        )
        return star.dimension(dimension).select(
            *join_keys, lit(dimension.name).alias("table_name"), *labels
        )

    members = union_all(
        select_member_labels(*indexed_dim) for indexed_dim in enumerate(DIMENSIONS)
    )
    member_usage = members.join(
        _aggregate_foreign_key_usage(star), ["position", "id"], "left"
    ).withColumn("trips", zeroifnull("trips"))
    fact_totals = (
        lit(FACT_TABLE).alias("table_name"),
        count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
    )
    return union_all(
        [member_usage.drop("position", "id"), star.fact().agg(*fact_totals)]
    ).withColumnRenamed("amount", "total_amount")


def compute_table_stats(star: Star) -> DataFrame:
    """Compute each table's row count, distinct primary key count, and the count and total amount of matching trips."""
    has_id = isnotnull("id")
    member_count = col("holders")
    is_in_dimension = has_id & (member_count > 0)
    dimension_stats = _match_usage_to_members(star).groupBy(
        _dimension_name().alias("table_name")
    )
    dimension_stats = dimension_stats.agg(
        F.sum(member_count).alias("n_rows"),
        count_if(is_in_dimension).alias("n_ids"),
        F.sum(when(is_in_dimension, col("trips")).otherwise(0)).alias("trips"),
        F.sum(when(is_in_dimension, col("amount"))).alias("total_amount"),
    )
    # Trip ids form long contiguous ranges, so bitmaps give a distinct count without shuffling one row per trip.
    buckets = star.fact().groupBy(bitmap_bucket_number("id_corsa"))
    distinct_id_count = bitmap_count(
        bitmap_construct_agg(bitmap_bit_position("id_corsa"))
    ).alias("ids")
    buckets = buckets.agg(
        count("*").alias("rows"),
        distinct_id_count,
        F.sum("total_amount").alias("amount"),
    )
    counts = (zeroifnull(F.sum(name)) for name in ("rows", "ids", "rows"))
    return dimension_stats.union(buckets.agg(lit(FACT_TABLE), *counts, F.sum("amount")))


def audit_star(star: Star) -> DataFrame:
    """Return one row of integrity metrics per dimension."""
    has_id = isnotnull("id")
    member_count = col("holders")
    trip_count = col("trips")
    by_dimension = _match_usage_to_members(star).groupBy(
        _dimension_name().alias("dimension")
    )
    return by_dimension.agg(
        F.sum(member_count).alias("members"),
        F.sum(when(has_id & (trip_count > 0), 0).otherwise(member_count)).alias(
            "unused_members"
        ),
        F.sum(when(has_id & (member_count > 0), trip_count).otherwise(0)).alias(
            "matched_trips"
        ),
        F.sum(when(has_id, 0).otherwise(trip_count)).alias("null_key_trips"),
        F.sum(when(has_id, 0.0).otherwise(zeroifnull("amount"))).alias(
            "null_key_amount"
        ),
        F.sum(when(has_id & (member_count == 0), trip_count).otherwise(0)).alias(
            "dangling_trips"
        ),
        count_if(has_id & (member_count > 1)).alias("repeated_ids"),
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema: total and unused members, dangling or duplicate ids, null-key trips and revenue."""
    return audit_star(current_star(spark, data_dir))
