"""Serve marts from per-load summary tables, so that an incremental refresh scans only newly loaded trips.

Summaries store dimension keys rather than attributes. They therefore remain valid when a later load updates a
dimension row, such as the month name of a date, and are used for as long as their load is part of the star schema.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.operators.projection import create_local_df
from farehouse.plans.marts.definitions import LEFT_MARTS, MARTS, Mart, has_duration
from farehouse.plans.star.layout import load_folder
from farehouse.plans.star.model import (
    DATE,
    DROPOFF_ZONE,
    FACT_SCHEMA,
    PAYMENT,
    PICKUP_ZONE,
    TAXI,
)
from farehouse.plans.star.store import Star, write_tables
from farehouse.sources.journal import Journal

# A single summary over all five dimensions would have a row per day and route, making it nearly as large as the fact table.
SUMMARIES = {
    "by_pickup": (DATE, TAXI, PAYMENT, PICKUP_ZONE),
    "by_dropoff": (DROPOFF_ZONE,),
}

# The pickup summary is still large, so it is rolled up to each of its dimensions to serve single-dimension marts.
_DETAILED, _ROLL_UP = "by_pickup", "by_member"

_WRITTEN, _ROLLED_UP = "written", "rolled up"
_log = logging.getLogger(__name__)


def _folder(star: Star, load: int) -> str:
    return f"{load_folder(star.path, load)}/summaries"


def _find_covering_summary(mart: Mart) -> str:
    for name, dimensions in SUMMARIES.items():
        if set(mart.dimensions) <= set(dimensions):
            return name
    raise ValueError(f"No summary has all dimensions of {mart.name}.")


def _summary(fact: DataFrame, name: str) -> DataFrame:
    """Compute partial aggregates for all marts this summary serves, grouped by its foreign keys and ``has_duration``."""
    marts = (
        mart
        for mart in (*MARTS.values(), *LEFT_MARTS.values())
        if _find_covering_summary(mart) == name
    )
    agg_exprs = {
        col_name: expr for mart in marts for col_name, expr in mart.parts().items()
    }
    grain = [
        *(dimension.foreign_key for dimension in SUMMARIES[name]),
        has_duration().alias("has_duration"),
    ]
    return fact.groupBy(*grain).agg(
        *(expr.alias(col_name) for col_name, expr in agg_exprs.items())
    )


def _roll_up(summary_df: DataFrame) -> DataFrame:
    """Roll up the pickup summary's partial aggregates by ``foreign_key``, ``id`` and ``has_duration``."""
    foreign_keys = [dimension.foreign_key for dimension in SUMMARIES[_DETAILED]]
    measure_cols = summary_df.drop(*foreign_keys, "has_duration").columns
    unpivoted_df = summary_df.unpivot(
        ["has_duration", *measure_cols], foreign_keys, "foreign_key", "id"
    )
    return unpivoted_df.groupBy("foreign_key", "id", "has_duration").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def _read(star: Star, name: str) -> DataFrame:
    """Read a summary or the rollup across all loads, using an explicit schema to avoid a schema inference job."""
    empty_fact_df = create_local_df(star.spark, [], FACT_SCHEMA)
    template_df = (
        _roll_up(_summary(empty_fact_df, _DETAILED))
        if name == _ROLL_UP
        else _summary(empty_fact_df, name)
    )
    return star.spark.read.schema(template_df.schema).parquet(
        *(f"{_folder(star, load)}/{name}" for load in star.loads)
    )


def write_missing_summaries(star: Star) -> None:
    """Write summary tables for each load that does not have them yet."""
    if not star.loads:
        raise ValueError(
            f"The star at {star.path} was written by another tool, so it has no loads to summarise."
        )
    for load in star.loads:
        single_load_star = replace(star, loads=(load,))
        folder = _folder(star, load)
        journal = Journal(star.spark, folder)
        if _WRITTEN not in journal:
            _log.info("Summarising load %d of %s", load, star.path)
            fact = single_load_star.fact()
            write_tables(
                star.spark, {name: _summary(fact, name) for name in SUMMARIES}, folder
            )
            journal.record(_WRITTEN)
        if _ROLLED_UP not in journal:
            write_tables(
                star.spark,
                {_ROLL_UP: _roll_up(_read(single_load_star, _DETAILED))},
                folder,
            )
            journal.record(_ROLLED_UP)


def query_from_summaries(star: Star, mart: Mart) -> DataFrame:
    """Return the same rows as ``mart.query(star)`` without scanning the fact table. The summaries must already exist."""
    name = _find_covering_summary(mart)
    if name == _DETAILED and len(mart.dimensions) == 1:
        foreign_key = mart.dimensions[0].foreign_key
        subtotals = (
            _read(star, _ROLL_UP)
            .where(col("foreign_key") == foreign_key)
            .withColumnRenamed("id", foreign_key)
        )
    else:
        subtotals = _read(star, name)
    return mart.from_subtotals(
        star, subtotals.where(col("has_duration")) if mart.needs_duration else subtotals
    )
