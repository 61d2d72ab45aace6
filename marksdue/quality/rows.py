"""Row-level validation of the exports, with a quarantine for invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import is_clock_time, parse_timestamp
from marksdue.functions.text import is_nameless
from marksdue.functions.values import fingerprint
from marksdue.operators.joins import join_lookup
from marksdue.runtime import (
    broadcast_if_small,
    resolve_output_dir,
    repartition_for_parallelism,
)
from marksdue.schemas import EXPORT_COLUMNS
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import read_exports


def flag_duplicates(exports: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag for rows that duplicate an earlier row in the same snapshot.

    Only row hashes are aggregated, and only duplicated hashes are joined back. This avoids skew
    from sending every copy of a heavily duplicated row to one task. If the duplicated hashes are
    small enough to broadcast, the full rows are not shuffled at all.
    """
    hash_cols = fingerprint(["snapshot_date", *EXPORT_COLUMNS])
    hashed = exports.withColumns(hash_cols)
    first_occurrences = (
        hashed.groupBy(*hash_cols)
        .agg(F.min("src_order").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return join_lookup(
        hashed, broadcast_if_small(first_occurrences), list(hash_cols)
    ).select(
        *exports.columns, F.expr("coalesce(src_order > original, false) AS repeated")
    )


def with_rejection_reasons(exports: DataFrame) -> DataFrame:
    """Add ``reasons``, the failed rules joined with ``|``. Blank rows get only ``blank_row``."""
    class_date = F.col("class_date")
    rules = {
        "no_teacher": is_nameless(F.col("teacher")),
        "no_class_type": F.col("class_type").isNull(),
        "no_date": class_date.isNull(),
        "bad_date": class_date.isNotNull() & parse_timestamp(class_date).isNull(),
        "bad_start_time": ~is_clock_time(F.col("start_time")),
        "repeated_row": F.col("repeated"),
    }
    failed_rules = F.concat_ws(
        "|", *[F.when(condition, name) for name, condition in rules.items()]
    )
    reasons = F.when(F.coalesce(*EXPORT_COLUMNS).isNull(), "blank_row").otherwise(
        failed_rules
    )
    return flag_duplicates(exports).select(*exports.columns, reasons.alias("reasons"))


class ValidatedExports:
    """Valid and quarantined rows, stored as two partitions of one table.

    Both are written in one pass and committed atomically, so every row is in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, split_by="quarantined")

    def replace(self, exports: DataFrame) -> None:
        """Validate ``exports`` and replace the table contents with the result."""
        self._table.replace(
            with_rejection_reasons(exports).withColumn(
                "quarantined", F.col("reasons") != ""
            )
        )

    def sound(self) -> DataFrame:
        """Return the rows that pass every validation rule."""
        return (
            self._table.read().filter("NOT quarantined").drop("quarantined", "reasons")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows, unchanged, with their ``reasons``."""
        return self._table.read().filter("quarantined").drop("quarantined")


@job
def validate_export_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split exports into valid and quarantined rows, and return one row per rule violation."""
    validated = ValidatedExports(spark, resolve_output_dir(spark, out, "validated"))
    validated.replace(
        repartition_for_parallelism(read_exports(spark, data_dir), "src_order")
    )
    rule_name = F.explode(F.split("reasons", r"\|")).alias("rule_name")
    return validated.quarantine().select("src_order", rule_name, "snapshot_date")
