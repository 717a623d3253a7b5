"""Match refunds to their charges, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.numbers import is_finite
from farehouse.functions.trips import TRIP_KEY_COLUMNS
from farehouse.operators.lookup import filter_by_keys
from farehouse.operators.projection import union_all
from farehouse.operators.running import with_running_aggregate
from farehouse.sources.schemas import (
    DOUBLE,
    FLAG,
    HANDOFF_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from farehouse.sources.stores import DAY, BatchTable, DatePartitionedTable
from farehouse.sources.tables import stream_table
from farehouse.sources.workspace import materialize, new_folder_path
from farehouse.streaming.runner import delivery_name, start_foreach_batch

# A refund reverses a charge that was received at most this many days before it.
REFUND_WINDOW_DAYS = 30

_PAYMENT_SCHEMA = build_schema(
    *(HANDOFF_SCHEMA[name] for name in TRIP_KEY_COLUMNS), amount=DOUBLE
)
_ARRIVAL_SCHEMA = build_schema(*_PAYMENT_SCHEMA, received_at=TIMESTAMP)
_LEDGER_SCHEMA = build_schema(*_ARRIVAL_SCHEMA, is_refund=FLAG)
_REFUNDS_SCHEMA = build_schema(*_ARRIVAL_SCHEMA, charge_received_at=TIMESTAMP)


def _refunds_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{path}/refunds", _REFUNDS_SCHEMA, DAY)


def read_matched_refunds(spark: SparkSession, path: str) -> DataFrame:
    """Read all refunds, each with the arrival time of its matching charge, or null if still unmatched."""
    refunds = _refunds_table(spark, path).read()
    return refunds.select(
        *_PAYMENT_SCHEMA.names,
        col("received_at").alias("refund_received_at"),
        "charge_received_at",
    )


def match_charges(
    refunds: DataFrame, charges: DataFrame, owner: str | None = None
) -> DataFrame:
    """Match each distinct refund to the latest charge in its refund window, from ``charges`` or its existing match.

    This is an as-of join per payment key, which avoids pairing a refund with every charge for its trip.
    ``owner`` is passed to :func:`materialize` for the two intermediate tables.
    """
    # Materializing lets the planner see that the refunds are small and join them without shuffling the charges.
    refunds = materialize(refunds.distinct(), "refunds", owner)
    candidates = filter_by_keys(
        charges, refunds, _PAYMENT_SCHEMA.names, "semi"
    ).distinct()
    candidates = materialize(
        candidates.withColumn("charge_received_at", col("received_at")),
        "charges",
        owner,
    )
    events = union_all([refunds.withColumn("is_refund", lit(True)), candidates])
    received_date = col("received_at").cast("date")
    in_refund_window = col("running") >= timestamp_add(
        "DAY", lit(-REFUND_WINDOW_DAYS), "received_at"
    )
    return (
        with_running_aggregate(
            events,
            _PAYMENT_SCHEMA.names,
            "received_at",
            received_date,
            F.max,
            "charge_received_at",
        )
        .where("is_refund")
        .select(
            *_ARRIVAL_SCHEMA.names,
            when(in_refund_window, col("running")).alias("charge_received_at"),
        )
        .distinct()
    )


def start_refund_matching(
    trips: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ledger of all payments and a table of refunds with their latest matching charge.

    Both are partitioned by trip date. New refunds are matched against the stored charges in their partitions, and
    existing refunds are rematched only if the micro-batch contains a payment with the same key. A refund appears in
    the output as soon as its micro-batch is processed, matched or not.
    """
    total = col("total_amount")
    payments = trips.where(is_finite(total) & (total != 0)).select(
        *TRIP_KEY_COLUMNS,
        F.abs(total).alias("amount"),
        "received_at",
        (total < 0).alias("is_refund"),
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = BatchTable(batch_df.sparkSession, f"{path}/ledger", _LEDGER_SCHEMA)
        new_payments = materialize(batch_df, "payments", owner=path)
        new_refunds = new_payments.where("is_refund").drop("is_refund")
        charges = (
            ledger.read_earlier(batch_id, new_refunds)
            .union(new_payments)
            .where("NOT is_refund")
            .drop("is_refund")
        )

        def merge_refunds(existing: DataFrame) -> DataFrame:
            payment_keys = new_payments.select(*_PAYMENT_SCHEMA.names).distinct()
            affected, unaffected = (
                filter_by_keys(existing, payment_keys, _PAYMENT_SCHEMA.names, how)
                for how in ("semi", "anti")
            )
            return unaffected.unionByName(
                match_charges(union_all([affected, new_refunds]), charges, owner=path)
            )

        _refunds_table(batch_df.sparkSession, path).merge(
            delivery_name(batch_id), new_payments, merge_refunds
        )
        ledger.append(new_payments.hint("rebalance", DAY), batch_id)

    return start_foreach_batch(payments, match_batch, path, every)


def stream_refund_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match newly arrived refunds and charges, and return all refunds, matched or not."""
    path = f"{output_dir or new_folder_path(spark, 'stream')}/refund_matching"
    start_refund_matching(
        stream_table(spark, data_dir, "ready_trips"), path, every
    ).awaitTermination()
    return read_matched_refunds(spark, path)
