"""A commit log of the completed steps in an output folder, which makes loads idempotent and resumable."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from farehouse.sources.files import Folder

# An empty step name is a rollback marker: it invalidates all steps from a given sequence number onward.
_UNDO = ""


class JournalEntry(NamedTuple):
    """A committed step. Sequence numbers increase monotonically and are never reused, even after a rollback."""

    number: int
    step: str
    note: str


class Journal:
    """A commit log stored as one empty marker file per completed step, under ``<path>/_journal``.

    A step is committed only after its output is complete, and readers see only committed steps, so an interrupted
    job exposes no partial output and can safely be rerun. Concurrent writers to the same folder are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/_journal")
        self.entries: list[JournalEntry] = []
        self.next_number = 0
        for name in self._folder.names():
            if not name.startswith("."):
                number, step, note = name.split("+")
                self._take(JournalEntry(int(number), unquote(step), unquote(note)))

    def __contains__(self, step: str) -> bool:
        return any(entry.step == step for entry in self.entries)

    def entries_until(self, step: str) -> list[JournalEntry]:
        """Return the committed entries up to and including the last occurrence of ``step``."""
        if step not in self:
            raise ValueError(f"{step!r} is not in the journal at {self._folder.uri}.")
        return self.entries[
            : max(
                n for n, entry in enumerate(self.entries, start=1) if entry.step == step
            )
        ]

    def record(self, step: str, note: str = "") -> None:
        """Commit a completed step."""
        if step == _UNDO:
            raise ValueError("A step needs a name.")
        self._append(step, note)

    def restart(self) -> None:
        """Invalidate all earlier steps, because their output is about to be overwritten."""
        self._append(_UNDO, "0")

    def undo_after(self, entry: JournalEntry) -> None:
        """Invalidate the steps after ``entry`` so that they can be rerun."""
        self._append(_UNDO, str(entry.number + 1))

    def _append(self, step: str, note: str) -> None:
        entry = JournalEntry(self.next_number, step, note)
        self._folder.write(
            f"{entry.number:09d}+{quote(step, safe='')}+{quote(note, safe='')}"
        )
        self._take(entry)

    def _take(self, entry: JournalEntry) -> None:
        self.next_number = entry.number + 1
        if entry.step == _UNDO:
            self.entries = [
                existing
                for existing in self.entries
                if existing.number < int(entry.note)
            ]
        else:
            self.entries.append(entry)
