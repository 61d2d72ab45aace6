"""Suggested corrections for manually maintained lists, whose entries apply only on an exact match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.sessions import session_identifier
from marksdue.functions.text import collapse_whitespace
from marksdue.functions.values import prevent_inlining
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by, distinct_values
from marksdue.operators.joins import join_lookup, with_clean_names, exclude_listed
from marksdue.operators.routing import Routes
from marksdue.plans.detail import with_class_ts
from marksdue.runtime import materialize
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.tables import read_area_routes, read_table, read_tables


def _normalize_entry(column: str) -> Column:
    """Lowercase an entry, normalize its whitespace and strip the leading zero from a date's day."""
    normalized = F.trim(collapse_whitespace(F.lower(column)))
    return F.regexp_replace(normalized, " 0([0-9] [a-z]{3} [0-9]{4} )", " $1")


def _normalize_alphanumeric(label: Column) -> Column:
    return F.regexp_replace(F.lower(label), r"[^\p{L}\p{N}]", "")


def find_near_matches(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``entry`` that matches only after normalization, with the suggested target.

    Both inputs must have a single column.
    """
    keyed_entries = (
        entries.toDF("entry").distinct().withColumn("key", _normalize_entry("entry"))
    )
    candidates = drop_null_keys(targets.toDF("target"), "target")
    return (
        candidates.withColumn("key", prevent_inlining(_normalize_entry("target")))
        .transform(join_lookup, keyed_entries, ["key"], "inner")
        .groupBy("entry")
        .agg(
            F.min("target").alias("suggested_entry"),
            F.expr("bool_or(target = entry) AS exact"),
        )
        .filter("NOT exact")
        .drop("exact")
    )


def run_together(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Find entries that concatenate two known names with no separator; return one row per name."""
    tokens = F.split("entry", r"(?<=[^ ])(?=\p{Lu})")
    candidate_splits = (
        exclude_listed(entries.toDF("entry"), "entry", names.toDF("entry"))
        .select("entry", F.posexplode(tokens).alias("cut", "piece"))
        .filter("cut > 0")
        .withColumn("first", F.array_join(F.slice(tokens, 1, F.col("cut")), ""))
        .withColumn("second", F.substr("entry", F.length("first") + 1))
    )
    for name_col in ("first", "second"):
        candidate_splits = join_lookup(
            candidate_splits, names.toDF(name_col), [name_col], "left_semi"
        )
    return candidate_splits.selectExpr(
        "entry", "stack(2, first, second) AS suggested_entry"
    ).distinct()


def suggest_exclusion_fixes(
    exports: DataFrame,
    aliases: DataFrame,
    roster: DataFrame,
    excluded_teachers: DataFrame,
    excluded_sessions: DataFrame,
) -> DataFrame:
    """Return mistyped teacher and session exclusions with their suggested corrections."""
    cleaned = with_clean_names(exports.select(*RAW_SESSION_KEY).distinct(), aliases)
    session_id = session_identifier("class_ts").alias("session_id")
    sessions = materialize(with_class_ts(cleaned).select("teacher", session_id))
    teachers = distinct_values(sessions, "teacher")
    excluded_names = excluded_teachers.select("teacher")
    known_names = materialize(
        teachers.union(distinct_values(roster, "roster_name")).distinct()
    )

    def label_fixes(df: DataFrame, list_name: str, error_type: str) -> DataFrame:
        return df.select(
            F.lit(list_name).alias("list_name"), "*", F.lit(error_type).alias("slip")
        )

    session_fixes = find_near_matches(
        excluded_sessions.select("session_id"), sessions.select("session_id")
    )
    return (
        label_fixes(session_fixes, "session", "spelling")
        .union(
            label_fixes(
                find_near_matches(excluded_names, teachers), "teacher", "spelling"
            )
        )
        .union(
            label_fixes(
                run_together(excluded_names, known_names), "teacher", "run_together"
            )
        )
    )


def suggest_area_fixes(roster: DataFrame, routes: Routes) -> DataFrame:
    """Return each center's unrouted roster areas with a ``suggested_area`` that has a route.

    The ``basis`` is ``spelling`` if the two match after alphanumeric normalization. Otherwise it is
    ``center``, and the suggestion is the most frequent routed area in that center's roster rows.
    """
    area = F.col("teacher_area")
    area_counts = count_by(
        drop_null_keys(roster, "teacher_area"),
        ["teacher_area", "teacher_center"],
        "roster_rows",
    )
    routed_areas = F.lit(list(routes.bucket_of)).cast("array<string>")
    is_routed = F.array_contains(routed_areas, area)
    most_common_areas = (
        area_counts.filter(is_routed)
        .groupBy("teacher_center")
        .agg(F.min_by(area, F.struct(-F.col("roster_rows"), area)).alias("usual_area"))
    )
    matches = F.filter(
        routed_areas,
        lambda label: _normalize_alphanumeric(label) == _normalize_alphanumeric(area),
    )
    basis = F.when(F.size(matches) > 0, "spelling").when(
        F.isnotnull("usual_area"), "center"
    )
    return (
        area_counts.filter(~is_routed)
        .join(most_common_areas, "teacher_center", "left")
        .select(
            *area_counts.columns,
            F.coalesce(F.array_min(matches), "usual_area").alias("suggested_area"),
            basis.alias("basis"),
        )
    )


@job
def exclusion_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for mistyped exclusions, which leave a teacher or session in the report."""
    table_names = [
        "teacher_aliases",
        "roster",
        "excluded_teachers",
        "excluded_sessions",
    ]
    return suggest_exclusion_fixes(
        *read_tables(spark, data_dir, "raw_export", *table_names)
    )


@job
def area_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for roster areas that map to no bucket and therefore block a report."""
    return suggest_area_fixes(
        read_table(spark, data_dir, "roster"), read_area_routes(spark, data_dir)
    )
