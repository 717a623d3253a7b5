"""Extract dimension members from trips and write the dimension tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    grouping,
    lit,
    raise_error,
    when,
)

from farehouse.operators.projection import union_all
from farehouse.plans.star import model
from farehouse.plans.star.model import Dimension, prepare_trips
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import new_folder_path, store_table


def extract_members(
    prepared_trips: DataFrame,
    dimensions: Sequence[Dimension],
    match_nulls: bool = False,
) -> DataFrame:
    """Extract the members of several dimensions into one wide table, tagged with their ``dimension`` name.

    Only one scan is needed: no two dimensions share a trip column, so each dimension forms its own grouping set.
    With ``match_nulls``, every dimension keeps members whose keys are incomplete.
    """
    grouping_sets = {dim.name: list(dim.columns.values()) for dim in dimensions}
    # A member may be null in every column, so its values cannot identify its grouping set.
    dimension_name = coalesce(
        *(
            when(grouping(columns[0]) == 0, name)
            for name, columns in grouping_sets.items()
        )
    )
    candidate_members = prepared_trips.groupingSets(
        list(grouping_sets.values()), *chain(*grouping_sets.values())
    ).agg(dimension_name.alias("dimension"))
    for dim in dimensions:
        if not (dim.keeps_incomplete_keys or match_nulls):
            candidate_members = candidate_members.where(
                (col("dimension") != dim.name) | dim.has_complete_key()
            )
    return merge_members([candidate_members], dimensions)


def as_members(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a dimension table to the column layout used by :func:`extract_members`."""
    renamed = table.select(*dimension.columns).toDF(*dimension.columns.values())
    return renamed.withColumn("dimension", lit(dimension.name))


def merge_members(
    tables: Iterable[DataFrame], dimensions: Sequence[Dimension]
) -> DataFrame:
    """Union the wide member tables and deduplicate them to one row per member, with its surrogate key ``id``.

    Conflicting attributes resolve to the minimum value, so the result does not depend on the order of rows or
    deliveries. A hash collision between two keys fails the job rather than merging distinct members.
    """
    key_columns = [source for dim in dimensions for source in dim.key.values()]
    attribute_columns = [
        source for dim in dimensions for source in dim.attributes.values()
    ]
    member_id = coalesce(
        *(when(col("dimension") == dim.name, dim.member_id()) for dim in dimensions)
    )
    members = (
        union_all(tables)
        .withColumn("id", member_id)
        .repartition("dimension", "id")
        .groupBy("dimension", "id", *key_columns)
        .agg(
            count("*").alias("spellings"),
            *(F.min(name).alias(name) for name in attribute_columns),
        )
        .withColumn(
            "keys_with_id", count("*").over(Window.partitionBy("dimension", "id"))
        )
    )
    collision_error = raise_error(
        format_string("Two members of %s have the id %d.", "dimension", "id")
    )
    checked_id = when(col("keys_with_id") == 1, col("id")).otherwise(collision_error)
    return members.select(
        "dimension", checked_id.alias("id"), *key_columns, *attribute_columns
    )


def select_dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's table from the result of :func:`extract_members`."""
    dimension_members = members.where(col("dimension") == dimension.name)
    return dimension_members.select(*dimension.columns.values(), "id").toDF(
        *dimension.schema.names
    )


def build_dimension(trips: DataFrame, dimension: Dimension, folder: str) -> DataFrame:
    """Overwrite one dimension table in ``folder``, reading only the trip columns that it needs."""
    members = extract_members(prepare_trips(trips), [dimension])
    return store_table(
        select_dimension_table(members, dimension), f"{folder}/{dimension.name}"
    )


def _run(
    spark: SparkSession, data_dir: str, output_dir: str | None, dimension: Dimension
) -> DataFrame:
    return build_dimension(
        read_trips(spark, data_dir),
        dimension,
        output_dir or new_folder_path(spark, "dimension"),
    )


def dim_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension: one member per trip date, even when the feeds have conflicting attributes."""
    return _run(spark, data_dir, output_dir, model.DATE)


def dim_zona_pickup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pickup zone dimension: one member per complete combination of location, borough and zone."""
    return _run(spark, data_dir, output_dir, model.PICKUP_ZONE)


def dim_zona_dropoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dropoff zone dimension: one member per complete combination of location, borough and zone."""
    return _run(spark, data_dir, output_dir, model.DROPOFF_ZONE)


def dim_tempo_pickup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the pickup time dimension: hour, minute and time band."""
    return _run(spark, data_dir, output_dir, model.PICKUP_TIME)


def dim_tempo_dropoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dropoff time dimension: hour, minute and time band."""
    return _run(spark, data_dir, output_dir, model.DROPOFF_TIME)


def dim_taxi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the taxi dimension: one member per combination of color and trip type."""
    return _run(spark, data_dir, output_dir, model.TAXI)


def dim_pagamento(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the payment dimension: one member per normalized payment code."""
    return _run(spark, data_dir, output_dir, model.PAYMENT)


def dim_fornitore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the vendor dimension."""
    return _run(spark, data_dir, output_dir, model.VENDOR)
