"""Calendar of snapshot dates. They are irregularly spaced, so finding the next needs a lookup."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.dates import date_array
from marksdue.runtime import create_small_df

_WORD_BITS = 32


class SnapshotCalendar:
    """Sorted snapshot dates. With at most one per day, they fit in the query plan as a literal."""

    def __init__(self, dates: Iterable[date]):
        self.dates = sorted(set(dates))
        self.array = date_array(self.dates)
        self.first = F.array_min(self.array)
        self.last = F.array_max(self.array)

    def position(self, snapshot_date: Column | str) -> Column:
        """Return a snapshot's zero-based index in the calendar."""
        snapshot_date = (
            F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
        )
        return F.array_position(self.array, snapshot_date).cast("int") - 1

    def after(self, snapshot_date: Column | str) -> Column:
        """Return the next snapshot date, or null for the last snapshot."""
        return F.get(self.array, self.position(snapshot_date) + 1)

    def before(self, snapshot_date: Column | str) -> Column:
        """Return the previous snapshot date, or null for the first snapshot."""
        return F.get(self.array, self.position(snapshot_date) - 1)

    def snapshots_per(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect each key's snapshot dates into ``seen``, one row per key and block of snapshots.

        Each block of ``_WORD_BITS`` snapshots is encoded as a bitmask. Spark merges bitmasks with
        a hash aggregate, whereas ``collect_set`` would make it sort every row.
        """
        bit_positions = [
            (day, *divmod(position, _WORD_BITS))
            for position, day in enumerate(self.dates)
        ]
        bit_lookup = create_small_df(
            df.sparkSession, bit_positions, "snapshot_date date, _word int, _bit int"
        )
        block_dates = F.slice(self.array, F.col("_word") * _WORD_BITS + 1, _WORD_BITS)
        seen_dates = F.filter(block_dates, lambda _, bit: F.getbit("_bits", bit) == 1)
        return (
            df.join(F.broadcast(bit_lookup), "snapshot_date")
            .groupBy(*keys, "_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
            .select(*keys, seen_dates.alias("seen"))
        )
