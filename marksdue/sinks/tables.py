"""Parquet tables that jobs update incrementally across runs."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marksdue.errors import NoInputError
from marksdue.filesystem import FileSystem
from marksdue.operators.filters import filter_in
from marksdue.operators.joins import join_lookup
from marksdue.runtime import collect_small, materialize
from marksdue.sinks.manifests import ManifestLog, new_version_id


class StoredTable:
    """A versioned Parquet table with atomic commits.

    ``split_by`` is the partition column: a non-null date, month or flag.
    Each write accepts ``notes``, metadata committed with the data, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, path: str, split_by: str | None = None):
        self.spark = spark
        self.path = path
        self.split_by = split_by
        self._manifests = ManifestLog(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifests.latest() is not None

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return (self._manifests.latest() or {}).get("notes", {})

    def read(self) -> DataFrame:
        """Read the latest committed version. The result is isolated from later commits."""
        manifest = self._manifests.latest()
        if manifest is None:
            raise NoInputError(f"no table has been written to {self.path}")
        return self._read(manifest, manifest["folders"])

    def read_changes(self, start_version: int, end_version: int) -> DataFrame:
        """Read the rows written in an inclusive version range, excluding any replaced within it."""
        manifest = self._manifests.numbered(end_version)
        prior_folders = set(
            (self._manifests.numbered(start_version - 1) or {}).get("folders", [])
        )
        return self._read(
            manifest,
            [name for name in manifest["folders"] if name not in prior_folders],
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(rows, notes, keep=lambda folder: False)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self._commit(rows, notes, keep=lambda folder: True)

    def replace_splits(
        self, rows: DataFrame, partition_values: Iterable, **notes
    ) -> None:
        """Overwrite only the given partitions, clearing those for which ``rows`` has no data."""
        suffixes = tuple(f"/{self.split_by}={value}" for value in partition_values)
        self._commit(rows, notes, keep=lambda folder: not folder.endswith(suffixes))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], **notes) -> None:
        """Insert or update rows by key, rewriting only the affected partitions."""
        updates_df = materialize(updates_df)
        partitions = collect_small(
            updates_df.select(self.split_by).distinct(), "partitions"
        )
        partition_values = [value for (value,) in partitions]
        merged_df = updates_df
        if self.exists():
            existing_df = filter_in(self.read(), self.split_by, partition_values)
            merged_df = join_lookup(
                existing_df, updates_df, keys, "left_anti"
            ).unionByName(updates_df)
        self.replace_splits(
            merged_df.repartitionByRange(self.split_by, *keys),
            partition_values,
            **notes,
        )

    def _read(self, manifest: dict, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(manifest["schema"]).option(
            "basePath", self.path
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(manifest["columns"])

    def _commit(
        self, rows: DataFrame, notes: dict, keep: Callable[[str], bool]
    ) -> None:
        version_dir = f"edition={new_version_id()}"
        output_path = f"{self.path}/{version_dir}"
        rows.write.parquet(output_path, partitionBy=self.split_by)
        new_folders = [version_dir]
        if self.split_by:
            names = FileSystem(self.spark, output_path).names(output_path)
            new_folders = [
                f"{version_dir}/{name}"
                for name in names
                if name.startswith(self.split_by)
            ]
        prior_folders = (self._manifests.latest() or {}).get("folders", [])
        self._manifests.add(
            {
                "columns": rows.columns,
                "schema": rows.schema.toNullable().toDDL(),
                "folders": [*filter(keep, prior_folders), *new_folders],
                "notes": notes,
            }
        )
