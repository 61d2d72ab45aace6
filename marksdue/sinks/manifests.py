"""Manifests: small JSON files that record which data directories are committed.

Data is always written to a new version (``edition=...``), then committed by adding a manifest.
Readers use the latest manifest, so they never see partial writes and replacements are atomic.
Each directory supports only one writer at a time.
"""

import json
import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from marksdue.filesystem import FileSystem


def new_version_id() -> str:
    """Return a unique, time-sortable ID for a write attempt."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class ManifestLog:
    """A directory's commit log, stored as sequentially numbered manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self.folder = f"{root}/_manifests"
        self._files = FileSystem(spark, root)

    def latest(self) -> dict | None:
        """Return the current manifest, or ``None`` if nothing has been committed."""
        return self.numbered(self._last_number())

    def numbered(self, commit_number: int) -> dict | None:
        """Return the manifest of a commit. Numbering starts at 1, and 0 returns ``None``."""
        return (
            json.loads(self._files.read_text(self._path(commit_number)))
            if commit_number
            else None
        )

    def add(self, manifest: dict) -> None:
        """Commit a new manifest, making it the current one."""
        text = json.dumps(manifest, indent=2, ensure_ascii=False, default=str)
        self._files.create_text(self._path(self._last_number() + 1), text)

    def unused_editions(self) -> list[str]:
        """List superseded or orphaned versions, safe to delete while no job uses the directory."""
        manifest_json = json.dumps(self.latest())
        version_dirs = [
            name
            for name in self._files.names(self._root)
            if name.startswith("edition=")
        ]
        return [
            f"{self._root}/{name}" for name in version_dirs if name not in manifest_json
        ]

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/{commit_number:08d}.json"

    def _last_number(self) -> int:
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in self._files.names(self.folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)
