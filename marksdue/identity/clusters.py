"""Name clustering and near-duplicate detection based on spelling alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.text import sorted_words
from marksdue.identity.names import (
    build_alias_edges,
    build_all_normalized_names,
    build_normalized_names,
)
from marksdue.operators.graphs import connected_components
from marksdue.operators.joins import join_lookup
from marksdue.operators.minhash import find_similar_pairs
from marksdue.runtime import materialize
from marksdue.sources.tables import read_tables

SIMILARITY_THRESHOLD = 0.7


def cluster_names(names: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster names from ``build_normalized_names`` that are connected or have the same words.

    All word orders of a name map to one graph node, so they need no ``edges`` between them.
    """
    components = connected_components(
        edges.select(
            sorted_words("name").alias("name"), sorted_words("other").alias("other")
        )
    )
    members = materialize(
        names.withColumn("node", sorted_words("tidy_name"))
        .join(components, "node", "left")
        .select(
            "tidy_name", "in_roster", F.coalesce("component", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        F.min("tidy_name").alias("cluster_name"),
        F.count("*").alias("cluster_size"),
        F.count_if("in_roster").alias("roster_names"),
    )
    return join_lookup(members, clusters, ["cluster"]).drop("cluster", "in_roster")


@job
def teacher_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity per teacher across the exports, both rosters and the alias list."""
    exports, aliases, roster, branch_roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster", "branch_roster"
    )
    names = build_all_normalized_names(exports, aliases, roster, branch_roster)
    return cluster_names(names, build_alias_edges(aliases))


@job
def approx_similar_names(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find near-duplicate names across exports and rosters without an all-pairs comparison."""
    exports, roster = read_tables(spark, data_dir, "raw_export", "roster")
    names = build_normalized_names(roster, exports.select("teacher")).select(
        "tidy_name"
    )
    return find_similar_pairs(names, threshold).toDF("name_a", "name_b", "similarity")
