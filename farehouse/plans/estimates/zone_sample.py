"""A stored sample of trips, stratified by pickup zone, for quick exploration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, greatest, least, lit, xxhash64

from farehouse.functions.numbers import is_finite
from farehouse.operators.sampling import stratified_sample
from farehouse.plans.star.model import PICKUP_ZONE
from farehouse.sources.tables import read_trips
from farehouse.sources.workspace import new_folder_path, store_table

# Sample 10% of each zone's trips, with a minimum of 30, or all of them if the zone has fewer.
SAMPLE_SIZE_DIVISOR = 10
MIN_SAMPLE_SIZE = 30


def sample_size(trips: Column) -> Column:
    """Return the sample size for a zone with the given trip count."""
    return least(
        trips, greatest(ceil(trips / SAMPLE_SIZE_DIVISOR), lit(MIN_SAMPLE_SIZE))
    )


def sample_trips_by_zone(trips: DataFrame, seed: int = 0) -> DataFrame:
    """Sample trips with a finite total uniformly and without replacement, stratified by pickup zone name.

    ``trips`` must be read directly from Parquet: trips have no ID and duplicates count as separate trips, so each is
    identified by its file and row index. The same files and ``seed`` give the same sample on any cluster.
    """
    eligible = trips.where(
        PICKUP_ZONE.has_complete_key() & is_finite(col("total_amount"))
    )
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return stratified_sample(eligible, ["pu_zone"], sample_size, row_hash)


def estimate_mean_total(sample: DataFrame) -> DataFrame:
    """Estimate mart 2 (mean total per zone) from the sample, with each zone's actual and sampled trip counts."""
    return sample.groupBy(col("pu_zone").alias("zone")).agg(
        F.max("stratum_rows").alias("trips"),
        count("*").alias("sampled"),
        avg("total_amount").alias("media_importo"),
    )


def sampled_zone_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sample of each pickup zone's trips and estimate mart 2 from it."""
    path = f"{output_dir or new_folder_path(spark, 'sample')}/sampled_trips"
    return estimate_mean_total(
        store_table(sample_trips_by_zone(read_trips(spark, data_dir)), path)
    )
