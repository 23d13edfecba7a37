"""Directory layout that makes plain Spark writes atomic.

Every write goes to a new folder, ``snapshot=<s>/batch=<b>``, and is committed only when Spark
writes its ``_SUCCESS`` marker. Replacing a table starts a new snapshot; appending adds a batch to
the current one. A batch can supersede earlier rows for a set of keys, which are first written to
``snapshot=<s>/replaced/batch=<b>``. Nothing is overwritten, renamed or deleted, so a job can
replace the table it is reading, and an interrupted write leaves either the old or the new
contents. Concurrent writers are not supported.
"""

from __future__ import annotations

import re

from daymark.sources.files import Folder

# Write the _SUCCESS marker even on clusters that disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_PARTITION_NUMBER_PATTERN = re.compile(r"=(\d+)(?:/_SUCCESS)?$")


class Snapshots:
    """A point-in-time listing of a folder's writes. Superseded snapshots are not scanned."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._begun = self._numbers("snapshot=*")
        self.number, committed_batches = 0, []
        for number in reversed(self._begun):
            if committed_batches := self._numbers(
                f"snapshot={number}/batch=*/_SUCCESS"
            ):
                self.number = number
                break
        self.path = f"{folder.path}/snapshot={self.number}"
        self.batches = [f"{self.path}/batch={batch}" for batch in committed_batches]
        replacement_batches = (
            self._numbers(f"snapshot={self.number}/replaced/batch=*")
            if committed_batches
            else []
        )
        self.replaced = [
            replaced_keys_path(f"{self.path}/batch={n}")
            for n in replacement_batches
            if n in committed_batches
        ]

    def _numbers(self, pattern: str) -> list[int]:
        matches = (
            _PARTITION_NUMBER_PATTERN.search(path)
            for path in self._folder.glob(pattern)
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_batch(self) -> str:
        """Return the path for the next append, skipping folders left by uncommitted writes."""
        existing_batches = self._numbers(
            f"snapshot={self.number}/{{batch=*,replaced/batch=*}}"
        )
        return (
            f"{self.path}/batch={existing_batches[-1] + 1 if existing_batches else 0}"
        )

    def next_snapshot(self) -> str:
        """Return the path for the first batch of a new snapshot."""
        return f"{self._folder.path}/snapshot={max(self._begun, default=0) + 1}/batch=0"

    def superseded(self) -> list[str]:
        """Return snapshot paths no new reader will use, for the storage retention policy to delete."""
        return [
            f"{self._folder.path}/snapshot={n}" for n in self._begun if n < self.number
        ]


def replaced_keys_path(batch_path: str) -> str:
    """Return the path of the keys whose earlier rows this batch replaces."""
    snapshot_path, _, batch_name = batch_path.rpartition("/")
    return f"{snapshot_path}/replaced/{batch_name}"
