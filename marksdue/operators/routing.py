"""Routing of areas and branches to report tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marksdue.errors import ConfigurationError
from marksdue.functions.values import lookup
from marksdue.runtime import collect_small

MAX_ROUTES = 10_000


@dataclass(frozen=True)
class Routes:
    """Maps labels to buckets. Reports list the buckets in order of first occurrence."""

    bucket_of: Mapping[str, str]

    @classmethod
    def from_table(cls, table: DataFrame, label_col: str) -> "Routes":
        """Load routes from a table with columns ``label_col``, ``bucket_name`` and ``bucket_no``."""
        rows = collect_small(
            table.select("bucket_no", "bucket_name", label_col), "routes", MAX_ROUTES
        )
        bucket_by_label = {label: bucket for _, bucket, label in sorted(rows)}
        if len(bucket_by_label) < len(rows):
            raise ConfigurationError(f"the routes list some {label_col} more than once")
        return cls(bucket_by_label)

    @property
    def buckets(self) -> list[str]:
        """All buckets in report order, including empty ones."""
        return list(dict.fromkeys(self.bucket_of.values()))

    def route(self, rows: DataFrame, label_col: str) -> DataFrame:
        """Add ``bucket_name`` by exact label match. There is no default: unmatched rows get null."""
        return rows.withColumn("bucket_name", lookup(label_col, self.bucket_of))
