"""Mart definitions: grouping columns, measures and the aggregation query shared by all marts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from farehouse.plans.star.model import (
    DATE,
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_ZONE,
    TAXI,
    Dimension,
)
from farehouse.plans.star.store import Star

_DURATION_MINUTES_COLUMN = "durata_viaggio_minuti"


def has_duration() -> Column:
    """Return a predicate matching fact rows with a positive trip duration."""
    return col(_DURATION_MINUTES_COLUMN) > 0


class Level(NamedTuple):
    """A dimension column to group by, and its output data type in the mart."""

    dimension: Dimension
    column: str
    shown_as: str = "string"


@dataclass(frozen=True)
class TripCount:
    """The number of trips."""

    def parts(self) -> dict[str, Column]:
        """Return the additive partial aggregates over fact rows."""
        return {"_trips": count("*")}

    def result(self) -> Column:
        """Combine the partial aggregates into the final measure."""
        return F.sum("_trips")


@dataclass(frozen=True)
class Mean:
    """The mean of a fact column's non-null values, or null if there are none."""

    column: str

    def parts(self) -> dict[str, Column]:
        """Return the additive partial aggregates over fact rows."""
        return {
            f"_sum_{self.column}": F.sum(self.column),
            f"_count_{self.column}": count(self.column),
        }

    def result(self) -> Column:
        """Combine the partial aggregates into the final measure."""
        return try_divide(F.sum(f"_sum_{self.column}"), F.sum(f"_count_{self.column}"))


@dataclass(frozen=True, eq=False)
class Mart:
    """An aggregate of the fact table by dimension columns. ``groups`` and ``measures`` are keyed by output column."""

    name: str
    groups: Mapping[str, Level]
    measures: Mapping[str, TripCount | Mean]
    keeps_unmatched: bool = False
    needs_duration: bool = False
    is_sorted: bool = False

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions that the mart groups by."""
        return tuple(dict.fromkeys(level.dimension for level in self.groups.values()))

    @property
    def fact_columns(self) -> list[str]:
        """The fact table columns that the mart reads."""
        mean_columns = [
            measure.column
            for measure in self.measures.values()
            if isinstance(measure, Mean)
        ]
        filter_columns = [_DURATION_MINUTES_COLUMN] if self.needs_duration else []
        return list(
            dict.fromkeys(
                [
                    *(dim.foreign_key for dim in self.dimensions),
                    *mean_columns,
                    *filter_columns,
                ]
            )
        )

    def parts(self) -> dict[str, Column]:
        """Return the partial aggregates needed by all of the mart's measures."""
        return {
            name: expr
            for measure in self.measures.values()
            for name, expr in measure.parts().items()
        }

    def query(self, star: Star) -> DataFrame:
        """Compute the mart from a star schema. The result is unordered.

        The fact table is pre-aggregated by its integer foreign keys, and only those subtotals are joined to the
        dimensions. Individual trips are never joined or shuffled, so key skew and dimension size are not a concern.
        """
        return self.from_subtotals(star, self.subtotals(star.fact(self.fact_columns)))

    def subtotals(self, fact: DataFrame) -> DataFrame:
        """Compute the mart's partial aggregates (:meth:`parts`), grouped by its dimension foreign keys."""
        df = fact.where(has_duration()) if self.needs_duration else fact
        partial_aggs = (expr.alias(name) for name, expr in self.parts().items())
        return df.groupBy(*(dim.foreign_key for dim in self.dimensions)).agg(
            *partial_aggs
        )

    def from_subtotals(self, star: Star, subtotals: DataFrame) -> DataFrame:
        """Join :meth:`subtotals`, or finer-grained ones, to the dimensions and roll them up to the mart's grain."""
        for dim in self.dimensions:
            columns = {
                name: level.column
                for name, level in self.groups.items()
                if level.dimension is dim
            }
            subtotals = star.label(
                subtotals, dim, "left" if self.keeps_unmatched else "inner", **columns
            )
        groups = (
            col(name).cast(level.shown_as).alias(name)
            for name, level in self.groups.items()
        )
        return subtotals.groupBy(*groups).agg(
            *(measure.result().alias(name) for name, measure in self.measures.items())
        )


MONTH = Level(DATE, "nome_mese")
ZONE = Level(PICKUP_ZONE, "zone")
COLOR = Level(TAXI, "taxi_color")
PAYMENT_CODE = Level(PAYMENT, "payment_type", "int")
DROPOFF_BOROUGH = Level(DROPOFF_ZONE, "borough")

# The numbers of the marts with one grouping column and one measure.
SIMPLE_MARTS = range(1, 6)

# Strict (inner join) variants: drop trips that have no match in one of the mart's dimensions.
MARTS = {
    1: Mart("DataMart_1", {"nome_mese": MONTH}, {"numero_corse": TripCount()}),
    2: Mart("DataMart_2", {"zone": ZONE}, {"media_importo": Mean("total_amount")}),
    3: Mart(
        "DataMart_3",
        {"taxi_color": COLOR},
        {"media_durata": Mean("durata_viaggio_minuti")},
    ),
    4: Mart(
        "DataMart_4",
        {"payment_type": PAYMENT_CODE},
        {"media_mancia": Mean("tip_amount")},
    ),
    5: Mart("DataMart_5", {"borough": DROPOFF_BOROUGH}, {"numero_corse": TripCount()}),
    6: Mart(
        "DataMart_6",
        {
            "nome_mese": MONTH,
            "taxi_color": COLOR,
            "payment_type": PAYMENT_CODE,
            "zone": ZONE,
        },
        {"numero_corse": TripCount(), "avg_importo": Mean("total_amount")},
        needs_duration=True,
        is_sorted=True,
    ),
}


def _left_join_mart(
    name: str, groups: Mapping[str, Level], measures: Mapping[str, TripCount | Mean]
) -> Mart:
    return Mart(
        name,
        groups,
        measures,
        keeps_unmatched=True,
        needs_duration=True,
        is_sorted=True,
    )


# Left join variants: keep every trip with a positive duration, and group unmatched trips under null.
LEFT_MARTS = {
    1: _left_join_mart("DataMart_1", {"fiscalmonthname": MONTH}, {"len": TripCount()}),
    2: _left_join_mart(
        "DataMart_2", {"zone": ZONE}, {"avg_total": Mean("total_amount")}
    ),
    3: _left_join_mart(
        "DataMart_3",
        {"taxi_color": COLOR},
        {"avg_duration": Mean("durata_viaggio_minuti")},
    ),
    4: _left_join_mart(
        "DataMart_4",
        {"payment_type": Level(PAYMENT, "payment_type", "bigint")},
        {"avg_tip": Mean("tip_amount")},
    ),
    5: _left_join_mart(
        "DataMart_5", {"borough": DROPOFF_BOROUGH}, {"len": TripCount()}
    ),
    6: _left_join_mart(
        "DataMart_6",
        {
            "nome_mese": MONTH,
            "taxi_color": COLOR,
            "payment_type": Level(PAYMENT, "payment_type"),
            "zone": ZONE,
        },
        {"avg_importo": Mean("total_amount"), "numero_corse": TripCount()},
    ),
}
