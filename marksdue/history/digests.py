"""Digest-based detection of snapshots or months that changed since a table was last loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError
from marksdue.functions.values import fingerprint
from marksdue.runtime import collect_small
from marksdue.sinks.tables import StoredTable


def digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the columns' values that is independent of row order."""
    hash_sums = [
        F.sum(part.cast("decimal(19, 0)")) for part in fingerprint(columns).values()
    ]
    return F.concat_ws("/", *hash_sums)


def digests_by(rows: DataFrame, period: str, columns: Sequence[str]) -> dict[str, str]:
    """Map each period, as a string, to its ``digest``. Scans once and shuffles only aggregates."""
    digests = rows.groupBy(period).agg(digest(columns))
    return {
        str(key): checksum for key, checksum in collect_small(digests, f"{period}s")
    }


def get_stored_digests(table: StoredTable) -> dict[str, str]:
    """Return the ``digests`` in a table's metadata, which incremental loads require."""
    if table.exists() and "digests" not in table.notes():
        raise ConfigurationError(
            f"{table.path} was not written by this job; name a new folder"
        )
    return table.notes().get("digests", {})


def find_changed_periods(incoming: dict[str, str], stored: dict[str, str]) -> list[str]:
    """Return the incoming periods that are new or whose digest differs from the stored one."""
    return sorted(
        period
        for period, checksum in incoming.items()
        if stored.get(period) != checksum
    )
