"""Track which files of an append-only table a job has processed.

Bookmarks track files rather than ingestion timestamps, so no load is missed, however late it
arrives or however long the job has been paused.
"""

from __future__ import annotations

import hashlib
import uuid

from fundgauge.sources import folders
from fundgauge.sources.warehouse import Warehouse


class Bookmark:
    """A ``consumer``'s progress through a table, and the ``rows`` still unprocessed when opened.

    Progress is stored as a directory with one file manifest per completed run. A job that stops
    before :meth:`advance` receives the same rows again, so its processing must be idempotent.
    """

    def __init__(self, warehouse: Warehouse, table_name: str, consumer: str) -> None:
        self._spark = warehouse.spark
        self._folder = f"{warehouse.output_dir}/bookmarks/{consumer}"
        names = folders.list_names(self._spark, self._folder)
        manifests = [
            f"{self._folder}/{name}" for name in names if name.endswith(".files")
        ]
        self.finished_runs = len(manifests)

        table = warehouse.table(table_name)
        files = table.files()
        processed = (
            {line for (line,) in self._spark.read.text(manifests).collect()}
            if manifests
            else set()
        )
        self._files = sorted(files.keys() - processed)
        self.rows = table.read_files([files[name] for name in self._files])

    @property
    def has_news(self) -> bool:
        """Whether any new files have arrived since the last completed run."""
        return bool(self._files)

    @property
    def tag(self) -> str:
        """Deterministic ID of this batch of files, used to tag the changes derived from it."""
        return hashlib.sha256("\n".join(self._files).encode()).hexdigest()[:32]

    def advance(self) -> None:
        """Atomically mark this batch of files as processed."""
        if self.has_news:
            temp_path = f"{self._folder}/_pending-{uuid.uuid4().hex}"
            folders.write_text(self._spark, temp_path, "\n".join(self._files))
            manifest_path = f"{self._folder}/{self.finished_runs + 1:010d}.files"
            folders.rename(self._spark, temp_path, manifest_path)
