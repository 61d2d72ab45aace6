"""Alias list maintenance: suggesting new aliases and resolving alias chains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.text import sorted_distinct_words
from marksdue.identity.names import find_unknown_names
from marksdue.operators.graphs import resolve_chains
from marksdue.operators.grouping import distinct_values
from marksdue.operators.name_joins import MAX_EDIT_DISTANCE, fuzzy_join_names
from marksdue.runtime import materialize
from marksdue.sources.tables import read_table, read_tables

# Ordered from highest to lowest confidence.
MATCH_KINDS = ["same_words", "spelling", "contained"]


def suggest_aliases(unknown_names: DataFrame, roster_names: DataFrame) -> DataFrame:
    """Return all fuzzy roster matches for each unknown name, ranked best first."""
    match_kind_index = (
        F.when(
            sorted_distinct_words("teacher") == sorted_distinct_words("roster_name"), 0
        )
        .when(F.col("distance") <= MAX_EDIT_DISTANCE, 1)
        .otherwise(2)
    )
    rank_window = Window.partitionBy("teacher").orderBy(
        "kind_no", "distance", "roster_name"
    )
    return (
        fuzzy_join_names(unknown_names, roster_names)
        .toDF("teacher", "roster_name")
        .withColumn("distance", F.levenshtein("teacher", "roster_name"))
        .withColumn("kind_no", match_kind_index)
        .select(
            "teacher",
            "roster_name",
            F.get(F.lit(MATCH_KINDS), "kind_no").alias("match_kind"),
            "distance",
            F.row_number().over(rank_window).alias("suggestion_no"),
        )
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its final name, or set ``in_loop`` if its chain leads into a cycle."""
    chains = resolve_chains(
        aliases.selectExpr("alias_name AS node", "canonical_name AS target")
    )
    return chains.selectExpr(
        "node AS alias_name",
        "IF(ended, target, NULL) AS final_name",
        "CAST(IF(ended, hops, NULL) AS int) AS hops",
        "NOT ended AS in_loop",
    )


@job
def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest roster names for teachers who do not appear in any roster."""
    exports, aliases, roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster"
    )
    roster_names = materialize(distinct_values(roster, "roster_name"))
    return suggest_aliases(
        materialize(find_unknown_names(exports, aliases, roster_names)), roster_names
    )


@job
def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten alias chains to their final names, since reports apply aliases only once."""
    return resolve_alias_chains(read_table(spark, data_dir, "teacher_aliases"))
