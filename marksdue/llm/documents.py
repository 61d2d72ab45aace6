"""Shared validation and input helpers for cross-document operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError
from marksdue.runtime import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def require(condition: bool, message: str) -> None:
    """Validate a parameter up front, raising ``ConfigurationError`` if ``condition`` is false."""
    if not condition:
        raise ConfigurationError(message)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null ID are dropped. Among rows with the same ID, the one whose text sorts last is
    kept. If the IDs are already unique, only the ID column is scanned to verify this.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    packed_df = docs.select("doc_id", F.struct("*").alias("row"))
    selected_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return packed_df.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.ifnull(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def compute_num_groups(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return the number of groups needed to keep each within about ``max_group_size``.

    The result is at least the number of shuffle partitions, so every task can get a group.
    """
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(total_size / max_group_size)
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
