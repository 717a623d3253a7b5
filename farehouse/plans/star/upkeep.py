"""Maintenance of an incrementally loaded star schema: list, roll back, withdraw and compact deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from farehouse.operators.projection import create_local_df
from farehouse.plans.star.layout import (
    COMPACTION,
    WITHDRAWAL,
    StarManifest,
    load_folder,
    publish,
)
from farehouse.plans.star.model import DATE, FACT_TABLE, MEMBERS_SCHEMA
from farehouse.plans.star.store import (
    DELIVERY_MEMBERS_TABLE,
    Star,
    write_dimension_snapshot,
    write_tables,
)
from farehouse.sources.journal import Journal


def list_deliveries(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the deliveries in the star schema at ``path``, oldest first."""
    return list(StarManifest(Journal(spark, path).entries).deliveries)


def roll_back(spark: SparkSession, path: str, target_delivery: str) -> Star:
    """Roll back the fact and dimension tables at ``path`` to their state right after ``target_delivery``.

    This only renames folders, so it is fast at any data volume. The names of rolled-back deliveries can be reused
    for their corrected versions.
    """
    # Fail before modifying the journal if the target snapshot's tables have been deleted.
    Star.open(spark, path, as_of=target_delivery).tables()
    journal = Journal(spark, path)
    journal.undo_after(journal.entries_until(target_delivery)[-1])
    publish(spark, path)
    return Star.open(spark, path)


def withdraw_delivery(spark: SparkSession, path: str, delivery: str) -> Star:
    """Remove one delivery from the star schema at ``path``, keeping later ones. Its name can then be reused.

    Dimensions are rebuilt from the remaining deliveries' member tables, without scanning the fact table. Other
    deliveries' fact rows are unchanged; only a compacted load containing this delivery is rewritten to exclude its
    rows. Withdrawing the same delivery again is a no-op.
    """
    star = Star.open(spark, path)
    journal = Journal(spark, path)
    if delivery not in journal:
        raise ValueError(f"The star at {path} never held a delivery {delivery!r}.")
    manifest = StarManifest(journal.entries)
    folder = load_folder(path, journal.next_number)
    if withdrawn := manifest.deliveries.pop(delivery, None):
        remaining_paths = [
            f"{load_folder(path, entry.number)}/{DELIVERY_MEMBERS_TABLE}"
            for entry in manifest.deliveries.values()
        ]
        reader = spark.read.schema(MEMBERS_SCHEMA)
        write_dimension_snapshot(
            [
                (
                    reader.parquet(*remaining_paths)
                    if remaining_paths
                    else create_local_df(spark, [], MEMBERS_SCHEMA)
                )
            ],
            folder,
        )
        if withdrawn.load in manifest.loads or not remaining_paths:
            is_withdrawn = col("id_corsa").between(
                withdrawn.trip_ids.start, withdrawn.trip_ids.stop - 1
            )
            write_tables(
                spark,
                {
                    FACT_TABLE: replace(star, loads=(withdrawn.load,))
                    .fact()
                    .where(~is_withdrawn)
                },
                folder,
            )
        journal.record(WITHDRAWAL + delivery, str(manifest.free_id))
    publish(spark, path)
    return Star.open(spark, path)


def compact_star(spark: SparkSession, path: str) -> Star:
    """Compact the deliveries added since the last compaction into one load, with fact rows sorted by date.

    Streaming writes a folder of small files per micro-batch. After compaction, scans open few files and a filter on
    ``id_data`` skips most of them. Rows, ids and delivery names are preserved, and no row is compacted twice. The old
    loads are retained for time travel; the returned snapshot does not depend on them.
    """
    star = Star.open(spark, path)
    journal = Journal(spark, path)
    manifest = StarManifest(journal.entries)
    if len(manifest.uncompacted) > 1:
        # Including the trip id lets a skewed date span several files.
        sort_columns = (DATE.foreign_key, "id_corsa")
        uncompacted_df = replace(star, loads=manifest.uncompacted).fact()
        sorted_df = uncompacted_df.repartitionByRange(
            *sort_columns
        ).sortWithinPartitions(*sort_columns)
        write_tables(
            spark,
            {**star.tables(), FACT_TABLE: sorted_df},
            load_folder(path, journal.next_number),
        )
        journal.record(COMPACTION, str(manifest.free_id))
    if journal.entries:
        publish(spark, path)
    return Star.open(spark, path)
