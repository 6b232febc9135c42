"""Staged Parquet table writes that can be recovered after an interruption.

A write saves its final data files to a staging directory next to the table, then commits by
listing the files they supersede in a pending marker. Publishing only renames files, so it can be
retried until it succeeds without writing any row twice. Superseded files are not deleted: they
are archived in the table's hidden `_superseded` directory, which readers ignore.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.sources.file_index import INDEX_FOLDER
from barwright.sources.layout import FILE_COLUMN, PartitionLayout

SUPERSEDED_FOLDER = "_superseded"

_PENDING_MARKER = "_PENDING"


@dataclass(frozen=True)
class StagedWrite:
    """A staging directory and its target table."""

    layout: PartitionLayout
    table_path: str
    folder: str

    @classmethod
    def begin(cls, layout: PartitionLayout, table_path: str) -> StagedWrite:
        """Start a write with its own staging directory."""
        return cls(layout, table_path, layout.files.new_folder(f"{table_path}.staging"))

    @classmethod
    def unfinished(cls, layout: PartitionLayout, table_path: str) -> list[StagedWrite]:
        """Return the table's writes that were committed but not fully published."""
        parent_dir, table_name = table_path.rsplit("/", 1)
        markers = layout.files.matching(
            parent_dir, f"{table_name}.staging-", _PENDING_MARKER
        )
        return [
            cls(layout, table_path, marker.removesuffix(f"/{_PENDING_MARKER}"))
            for marker in markers
        ]

    @property
    def draft(self) -> str:
        """The directory of staged files, which has the same layout as the table."""
        return f"{self.folder}/draft"

    def is_pending(self) -> bool:
        """Return whether the pending marker exists, so the table may depend on this directory."""
        return self.layout.files.exists(f"{self.folder}/{_PENDING_MARKER}")

    def commit(self, superseded: Sequence[str]) -> None:
        """Write the pending marker, so readers use the staged files instead of `superseded`."""
        self.layout.files.write_text(
            f"{self.folder}/{_PENDING_MARKER}", json.dumps(superseded)
        )

    def publish(self) -> None:
        """Swap in the staged files, then archive the superseded ones with the staging directory."""
        fs = self.layout.files
        for name in self._superseded():
            if not fs.exists(backup_path := f"{self.folder}/files/{name}.old"):
                fs.move(f"{self.table_path}/{name}", backup_path)
        index_files = (
            f"{INDEX_FOLDER}/{name}"
            for name in fs.names(f"{self.draft}/{INDEX_FOLDER}")
        )
        for name in (*index_files, *self.layout.file_names(self.draft)):
            fs.move(f"{self.draft}/{name}", f"{self.table_path}/{name}")
        write_id = self.folder.rpartition("-")[2]
        fs.move(self.folder, f"{self.table_path}/{SUPERSEDED_FOLDER}/{write_id}")

    def applied_to(self, scan_df: DataFrame) -> DataFrame:
        """Overlay this write on a table scan, returning the rows as they will be once published."""
        superseded_files = [
            name or self.table_path.rpartition("/")[2] for name in self._superseded()
        ]
        return scan_df.filter(~F.col(FILE_COLUMN).isin(superseded_files)).unionByName(
            self.layout.scan(self.draft)
        )

    def _superseded(self) -> list[str]:
        return json.loads(
            self.layout.files.read_text(f"{self.folder}/{_PENDING_MARKER}")
        )
