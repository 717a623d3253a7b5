"""Split trips into deliveries and track them by source file and received timestamp."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from farehouse.operators.projection import union_all
from farehouse.sources.files import Folder, literal_path
from farehouse.sources.tables import TABLES, table_path

# Default cutoff dates for this package's entry points. Each ends one delivery and starts the next.
NEW_YEAR_CUTOFF = date(2022, 1, 1)
MIDYEAR_CUTOFF = date(2022, 7, 1)

_TRIPS_TABLE = "ready_trips"


def _received_before(cutoff: date) -> Column:
    if cutoff in (date.min, date.max):
        return lit(cutoff == date.max)
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def split_deliveries(trips: DataFrame, *cutoffs: date) -> dict[str, DataFrame]:
    """Split a static set of trips into named deliveries, oldest first: one before each cutoff, plus the remainder.

    The names depend only on the cutoffs, not the data, so use :class:`DeliveryTracker` for a growing table.
    """
    deliveries = {}
    for cutoff in sorted(set(cutoffs)):
        deliveries[f"before {cutoff}"] = trips.where(_received_before(cutoff))
        trips = trips.where(~_received_before(cutoff))
    return {**deliveries, f"since {max(cutoffs)}": trips}


class DeliveryTracker:
    """Splits a growing table of hand-off trips into deliveries so that each row is loaded into a store exactly once.

    Each delivery has a manifest under ``<store_path>/_intake`` listing its files and exclusive cutoff date, and is
    named after that manifest's hash. The names in ``loaded_deliveries`` therefore determine each file's high-water
    mark, even if cutoffs changed, new files arrived or deliveries were rolled back between runs.
    If the mark cannot be determined, ``ValueError`` is raised to avoid losing or duplicating rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_path: str,
        loaded_deliveries: Sequence[str],
    ) -> None:
        self._spark = spark
        self._manifests = Folder(spark, f"{store_path}/_intake")
        # Collects only one row per file, like the file index that Spark keeps for any scan.
        listing = spark.read.format("binaryFile").load(
            table_path(data_dir, _TRIPS_TABLE)
        )
        fingerprints = listing.select(
            "_metadata.file_path",
            concat_ws("@", "length", unix_millis("modificationTime")),
        )
        self._stamps: dict[str, str] = dict(fingerprints.collect())
        self._loaded_until = dict.fromkeys(self._stamps, date.min)
        self._complete_after: dict[date, str] = {}
        manifest_names = set(self._manifests.names())
        for name in loaded_deliveries:
            if f"{name}.json" not in manifest_names:
                raise ValueError(
                    f"{store_path} holds the delivery {name!r}, which may overlap with these trips."
                )
            self._take(name, json.loads(self._manifests.read(f"{name}.json")))

    def pending(self, *cutoffs: date) -> Iterator[tuple[str, DataFrame]]:
        """Yield the rows not yet loaded as named deliveries: one ending before each cutoff, plus the remainder."""
        for until in (*sorted(cutoffs), date.max):
            files = {
                path: since
                for path, since in sorted(self._loaded_until.items())
                if since < until
            }
            if files:
                file_entries = {
                    path: [self._stamps[path], str(since)]
                    for path, since in files.items()
                }
                manifest = json.dumps({"until": str(until), "files": file_entries})
                prefix = "rest" if until == date.max else f"before-{until}"
                name = f"{prefix}-{hashlib.sha256(manifest.encode()).hexdigest()[:12]}"
                self._manifests.write(f"{name}.json", manifest)
                yield name, self._rows(files, until)
                self._take(name, json.loads(manifest))

    def last_before(self, cutoff: date) -> str:
        """Return the delivery after which the store contained exactly the source rows received before ``cutoff``."""
        if cutoff not in self._complete_after:
            raise ValueError(
                f"The store never held just the trips received before {cutoff}; use a new folder."
            )
        return self._complete_after[cutoff]

    def _take(self, name: str, manifest: dict) -> None:
        until = date.fromisoformat(manifest["until"])
        for path, (fingerprint, since) in manifest["files"].items():
            if self._stamps.get(path) != fingerprint:
                raise ValueError(
                    f"{path} was changed or removed after the delivery {name!r} had loaded it."
                )
            if self._loaded_until[path] != date.fromisoformat(since):
                raise ValueError(
                    f"The store lacks rows of {path} that came before those of the delivery {name!r}."
                )
            self._loaded_until[path] = until
        if set(self._loaded_until.values()) == {until}:
            self._complete_after[until] = name

    def _rows(self, files: dict[str, date], until: date) -> DataFrame:
        paths_by_start = defaultdict(list)
        for path, since in files.items():
            paths_by_start[since].append(literal_path(path))
        reader = self._spark.read.schema(TABLES[_TRIPS_TABLE])
        dfs = (
            reader.parquet(*paths).where(~_received_before(since))
            for since, paths in paths_by_start.items()
        )
        return union_all(dfs).where(_received_before(until))
