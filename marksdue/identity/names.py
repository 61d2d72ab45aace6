"""Input name datasets for the entity resolution jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksdue.operators.columns import union_by_name
from marksdue.operators.grouping import distinct_values
from marksdue.operators.joins import (
    with_clean_names,
    with_normalized_names,
    exclude_listed,
)


def filter_not_in_roster(df: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Return the rows whose ``teacher`` is not in the single-column ``roster_names``."""
    return exclude_listed(df, "teacher", roster_names.toDF("teacher"))


def find_unknown_names(
    exports: DataFrame, aliases: DataFrame, roster_names: DataFrame
) -> DataFrame:
    """Return the distinct, non-empty clean ``teacher`` names that are in no roster month."""
    clean_names = with_clean_names(distinct_values(exports, "teacher"), aliases).select(
        "teacher"
    )
    return filter_not_in_roster(
        clean_names.filter("teacher <> ''").distinct(), roster_names
    )


def build_normalized_names(roster: DataFrame, *other_sources: DataFrame) -> DataFrame:
    """Return one row per non-empty ``tidy_name`` across all sources, with an ``in_roster`` flag.

    Each of ``other_sources`` must be a single-column DataFrame of names.
    """
    in_roster = F.bool_or("in_roster").alias("in_roster")
    raw_names = union_by_name(
        roster.selectExpr("roster_name AS teacher", "true AS in_roster"),
        *[
            names.toDF("teacher").withColumn("in_roster", F.lit(False))
            for names in other_sources
        ],
    )
    normalized = with_normalized_names(raw_names.groupBy("teacher").agg(in_roster))
    return normalized.filter("tidy_name <> ''").groupBy("tidy_name").agg(in_roster)


def build_all_normalized_names(
    exports: DataFrame, aliases: DataFrame, roster: DataFrame, branch_roster: DataFrame
) -> DataFrame:
    """Apply ``build_normalized_names`` to every table that contains teacher names."""
    return build_normalized_names(
        roster,
        exports.select("teacher"),
        branch_roster.select("teacher"),
        aliases.select("alias_name"),
        aliases.select("canonical_name"),
    )


def build_alias_edges(aliases: DataFrame) -> DataFrame:
    """Return the aliases as (``name``, ``other``) edges between normalized, non-empty names."""
    edges = with_normalized_names(aliases, "alias_name", into="name")
    edges = with_normalized_names(edges, "canonical_name", into="other")
    return edges.filter("name <> '' AND other <> ''").select("name", "other")
