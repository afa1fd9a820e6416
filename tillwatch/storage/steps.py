"""Completion markers that let a restarted job skip finished steps."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwatch.storage import files

COMPLETION_MARKER = "_finished"


@dataclass(frozen=True)
class CachedStep:
    """A job step that writes to ``folder`` and whose output is determined by ``sources``.

    Any change to the sources or to the folder's top-level files invalidates the step. For a table,
    those files are its manifests, one of which is rewritten on every commit.

    Attributes:
        sources: Plain values, compared by their ``repr``.
    """

    spark: SparkSession
    folder: str
    sources: object

    def finish(self) -> None:
        """Write the completion marker to the output folder."""
        files.write_note(self.spark, f"{self.folder}/{COMPLETION_MARKER}", self.stamp())

    def is_finished(self) -> bool:
        """Return whether the folder still holds the complete output for these sources."""
        return (
            files.read_text(self.spark, f"{self.folder}/{COMPLETION_MARKER}")
            == self.stamp()
        )

    def stamp(self) -> str:
        """Return a fingerprint of the sources and output, usable as a downstream step's source."""
        all_files = files.list_files(self.spark, self.folder, recursive=False)
        output_files = [
            file
            for file in all_files
            if not file.path.endswith(f"/{COMPLETION_MARKER}")
        ]
        return hashlib.sha256(repr((self.sources, output_files)).encode()).hexdigest()
