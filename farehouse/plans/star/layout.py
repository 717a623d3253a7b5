"""Storage layout and commit protocol for the star schema.

The root folder holds nine plain Parquet tables with all current rows; each load is one fact table partition. A change
is staged in ``_loads/<number>``, committed by its journal entry, and then published by renaming folders. Superseded
data moves back under ``_loads``, so nothing is copied or deleted, and earlier versions stay readable. If a job stops
between two renames, a retry or the next change completes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from farehouse.plans.star.model import DIMENSIONS, FACT_TABLE
from farehouse.sources.files import Folder
from farehouse.sources.journal import JournalEntry, Journal

# Journal steps that are not deliveries. WITHDRAWAL is a prefix, followed by the name of the delivery to remove.
COMPACTION = "(compaction)"
WITHDRAWAL = "(withdrawal) "

_PARTITION, _EDITION_MARK = "load=", "_edition-"


class Delivery(NamedTuple):
    """A delivery's journal number, its trip id range, and the number of the load that currently holds its fact rows."""

    number: int
    trip_ids: range
    load: int


class StarManifest:
    """Star schema state rebuilt by replaying journal entries. Each entry records the next available trip id."""

    def __init__(self, entries: Sequence[JournalEntry]) -> None:
        self.deliveries: dict[str, Delivery] = {}
        self.edition, self.free_id = -1, 0
        for entry_number, step, next_trip_id in entries:
            if step == COMPACTION:
                self._move(self.uncompacted, entry_number)
            elif step.startswith(WITHDRAWAL):
                self._move(
                    [self.deliveries.pop(step.removeprefix(WITHDRAWAL)).load],
                    entry_number,
                )
            else:
                self.deliveries[step] = Delivery(
                    entry_number, range(self.free_id, int(next_trip_id)), entry_number
                )
            self.edition = entry_number
            self.free_id = int(next_trip_id)

    @property
    def loads(self) -> tuple[int, ...]:
        """The loads that make up the fact table. Withdrawing the only remaining delivery leaves one empty load."""
        return tuple(
            sorted({delivery.load for delivery in self.deliveries.values()})
        ) or (self.edition,)

    @property
    def uncompacted(self) -> tuple[int, ...]:
        """The loads that have not been rewritten since ingestion."""
        return tuple(
            delivery.load
            for delivery in self.deliveries.values()
            if delivery.load == delivery.number
        )

    def _move(self, source_loads: Sequence[int], target_load: int) -> None:
        for name, delivery in self.deliveries.items():
            if delivery.load in source_loads:
                self.deliveries[name] = delivery._replace(load=target_load)


def load_folder(path: str, load_number: int) -> str:
    """Return the folder where a journaled change is staged and where its tables are kept while not current."""
    return f"{path}/_loads/{load_number:06d}"


def table_folder(
    spark: SparkSession, path: str, load_number: int, table_name: str
) -> str:
    """Resolve the current path of a load's fact partition or its version of a dimension table."""
    unpublished_path = f"{load_folder(path, load_number)}/{table_name}"
    if table_name == FACT_TABLE:
        published_path = f"{path}/{FACT_TABLE}/{_PARTITION}{load_number}"
        return (
            published_path
            if Folder(spark, published_path).exists()
            else unpublished_path
        )
    return (
        f"{path}/{table_name}"
        if Folder(spark, f"{path}/{table_name}").holds(f"{_EDITION_MARK}{load_number}")
        else unpublished_path
    )


def publish(spark: SparkSession, path: str) -> None:
    """Update the nine tables to match the state committed in the journal.

    Stale fact partitions are removed before the dimensions are swapped and new ones are added afterwards, so no fact
    row ever references a missing dimension member.
    """
    manifest = StarManifest(Journal(spark, path).entries)
    star_folder = Folder(spark, path)
    fact_folder = Folder(spark, f"{path}/{FACT_TABLE}")
    staging_path = load_folder(path, manifest.edition)
    target_partitions = {f"{_PARTITION}{load}": load for load in manifest.loads}
    existing_names = set(fact_folder.names())
    for name in existing_names - target_partitions.keys():
        if name.startswith(_PARTITION):
            fact_folder.move(
                name,
                f"{load_folder(path, int(name.removeprefix(_PARTITION)))}/{FACT_TABLE}",
            )
        else:
            fact_folder.move(name, f"{staging_path}/replaced/{FACT_TABLE}/{name}")
    for name in set(Folder(spark, staging_path).names()) & {
        dim.name for dim in DIMENSIONS
    }:
        Folder(spark, f"{staging_path}/{name}").write(
            f"{_EDITION_MARK}{manifest.edition}"
        )
        if star_folder.holds(name):
            version_markers = [
                filename
                for filename in Folder(spark, f"{path}/{name}").names()
                if filename.startswith(_EDITION_MARK)
            ]
            archive_path = (
                load_folder(path, int(version_markers[0].removeprefix(_EDITION_MARK)))
                if version_markers
                else f"{staging_path}/replaced"
            )
            star_folder.move(name, f"{archive_path}/{name}")
        Folder(spark, staging_path).move(name, f"{path}/{name}")
    for name in target_partitions.keys() - existing_names:
        Folder(spark, load_folder(path, target_partitions[name])).move(
            FACT_TABLE, f"{path}/{FACT_TABLE}/{name}"
        )
