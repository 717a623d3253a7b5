"""Calendar attributes of a date. The fiscal year is the calendar year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    dayofmonth,
    dayofweek,
    dayofyear,
    elt,
    lit,
    month,
    quarter,
    substring,
)

# Hard-coded English names keep the output independent of the locale.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def weekday(date: Column) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(date) - 1


def day_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return elt(dayofweek(date), *map(lit, DAY_NAMES))


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return elt(month(date), *map(lit, MONTH_NAMES))


def sunday_week_number(date: Column) -> Column:
    """Return the non-ISO week number, which is 1 on 1 January and increments on each following Sunday."""
    days_from_new_year_to_last_sunday = dayofyear(date) - 1 - weekday(date)
    return ceil(days_from_new_year_to_last_sunday / 7) + 1


def month_index(date: Column) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return F.year(date) * 12 + month(date)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return all calendar attributes, keyed by feed column name. Each is null for a null date."""
    year = F.year(date)
    return {
        "fiscalyear": year.cast("bigint"),
        "fiscalquarter": quarter(date).cast("bigint"),
        "fiscalmonthnumber": month(date).cast("bigint"),
        "fiscalmonthofquarter": (month(date) - 3 * (quarter(date) - 1)).cast("bigint"),
        "fiscalweekofyear": sunday_week_number(date),
        "dayofweek": weekday(date).cast("bigint"),
        "dayname": day_name(date),
        "fiscalmonthname": month_name(date),
        "fiscalmonthyear": concat(substring(month_name(date), 1, 3), lit(" "), year),
        "fiscalquarteryear": concat(lit("Q"), quarter(date), lit(" "), year),
        "dayofmonthnumber": dayofmonth(date).cast("bigint"),
    }
