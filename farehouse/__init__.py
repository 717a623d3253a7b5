"""A taxi-trip data warehouse on Spark: feed cleaning, a star schema, data marts and supporting jobs."""

__version__ = "0.1.0"
