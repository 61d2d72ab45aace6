"""Entity resolution for teacher names: link variants of one person and flag shared names.

Spelling similarity only generates candidate pairs, which are then scored on activity. Shared
students, centers and sessions are evidence of a match. Being in two centers at the same time, or
both appearing on the same monthly roster, is evidence against one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.text import sorted_distinct_words
from marksdue.history.listings import filter_trackable_rows
from marksdue.identity.names import build_alias_edges, build_all_normalized_names
from marksdue.operators.columns import union_by_name
from marksdue.operators.graphs import resolve_chains
from marksdue.operators.grouping import top_n_per_key
from marksdue.operators.joins import with_normalized_names
from marksdue.operators.name_joins import variants
from marksdue.runtime import materialize
from marksdue.schemas import RAW_SESSION_KEY
from marksdue.sources.tables import read_tables

# Evidence label -> (SQL condition on a name pair, weight added to the log-odds of a match).
EVIDENCE_WEIGHTS = {
    "alias": ("aliased", 7.0),
    "same_words": ("same_words", 5.0),
    "one_edit": ("edits = 1", 2.5),
    "two_edits": ("edits = 2 AND NOT same_words", 1.0),
    "longer_form": ("edits > 2 AND NOT same_words AND NOT aliased", 1.5),
    "students": ("shared_students > 0", 3.0),
    "sessions": ("shared_sessions > 0", 2.0),
    "centers": ("shared_centers > 0", 1.5),
    "no_common_center": ("shared_centers = 0 AND both_placed", -1.5),
    "clashes": ("clashes > shared_sessions", -4.0),
    "same_roster_month": ("shared_months > 0", -6.0),
}
PRIOR_LOG_ODDS = -2.0
# Any of these flags a name as shared by several people. Booking errors make up to 5% of any
# teacher's slots clash, so the clash threshold is four standard deviations above that rate.
SHARED_NAME_SIGNALS = {
    "timetable": "clashing_slots >= greatest(3, slots / 20 + 4 * sqrt(slots / 20))",
    "roster": "conflicting_months >= greatest(3, months / 2)",
    "students": "students > 3 * students_of_a_busy_teacher",
}
BUSY_PERCENTILE = 0.95


def extract_name_activity(exports: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per normalized ``name``, activity ``kind`` and ``value``.

    The kinds are student, center, slot (a day and start time) and month (on the roster). Slots and
    months also have ``first_place`` and ``last_place``, which differ if the name appeared at
    several locations. An online class has no center, so its class type is used as the location.
    """
    raw_rows = exports.select(
        *RAW_SESSION_KEY, "channel", "center_name", "code"
    ).distinct()
    session_activity = with_normalized_names(
        filter_trackable_rows(raw_rows), into="name"
    ).selectExpr(
        "name",
        """stack(3,
            'student', code, NULL,
            'center', center_name, NULL,
            'slot', concat(class_day, ' ', start_time),
                CASE channel WHEN 'offline' THEN center_name WHEN 'online' THEN trim(class_type) END
        ) AS (kind, value, place)""",
    )
    roster_activity = with_normalized_names(
        roster, "roster_name", into="name"
    ).selectExpr(
        "name",
        """stack(2,
            'center', teacher_center, NULL,
            'month', roster_month, teacher_center
        ) AS (kind, value, place)""",
    )
    # Values and places are only compared for equality, so hash them to make grouping cheaper.
    place_hash = F.when(F.col("place").isNotNull(), F.xxhash64("place"))
    return (
        session_activity.union(roster_activity)
        .filter("name <> '' AND value IS NOT NULL")
        .groupBy("name", "kind", F.xxhash64("value").alias("value"))
        .agg(
            F.min(place_hash).alias("first_place"),
            F.max(place_hash).alias("last_place"),
        )
    )


def with_activity_stats(names: DataFrame, activity: DataFrame) -> DataFrame:
    """Add activity and location conflict counts to the output of ``build_normalized_names``."""
    counts = activity.groupBy("name").agg(
        F.count("*").alias("traces"),
        F.expr("count_if(kind = 'student') AS students"),
        F.expr("count_if(kind = 'center') AS centers"),
        F.expr("count_if(kind = 'slot') AS slots"),
        F.expr(
            "count_if(kind = 'slot' AND first_place <> last_place) AS clashing_slots"
        ),
        F.expr("count_if(kind = 'month') AS months"),
        F.expr(
            "count_if(kind = 'month' AND first_place <> last_place) AS conflicting_months"
        ),
    )
    return (
        names.withColumnRenamed("tidy_name", "name")
        .join(counts, "name", "left")
        .fillna(0)
    )


def with_shared_name_signals(names: DataFrame) -> DataFrame:
    """Add ``signs``, the matching ``SHARED_NAME_SIGNALS``, to ``with_activity_stats`` output."""
    [busy_student_count] = (
        names.filter("students > 0")
        .agg(F.percentile("students", BUSY_PERCENTILE))
        .first()
    )
    signals = [
        F.when(F.expr(condition), label)
        for label, condition in SHARED_NAME_SIGNALS.items()
    ]
    with_baseline = names.withColumn(
        "students_of_a_busy_teacher", F.lit(busy_student_count)
    )
    return with_baseline.withColumn("signs", F.concat_ws("|", *signals))


def generate_candidate_pairs(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return alias pairs, plus each non-roster name paired with its spelling variants.

    Pairs are deduplicated, with the higher-priority name (on the roster, then more active) as
    ``other``.
    """
    non_roster_names = names.filter("NOT in_roster").select("name")
    all_names = names.select("name")
    alias_pairs = build_alias_edges(aliases).withColumn("aliased", F.lit(True))
    priorities = names.select(
        "name", F.struct("in_roster", "traces", "name", "centers")
    )
    return (
        union_by_name(variants(non_roster_names, all_names), alias_pairs)
        .filter("name <> other")
        .join(priorities.toDF("name", "one"), "name")
        .join(priorities.toDF("other", "two"), "other")
        .groupBy(
            F.least("one", "two")["name"].alias("name"),
            F.greatest("one", "two")["name"].alias("other"),
            F.expr("one.centers > 0 AND two.centers > 0 AS both_placed"),
        )
        .agg((F.count("aliased") > 0).alias("aliased"))
    )


def compute_activity_overlap(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Count the activity that the two names of each pair share, omitting pairs with no overlap.

    Only the lower-priority name's activity is replicated per pair, then joined to the other's.
    """
    other_activity = activity.toDF(
        "other", "kind", "value", "their_first", "their_last"
    )
    same_place = "first_place IN (their_first, their_last) OR last_place IN (their_first, their_last)"
    return (
        pairs.join(activity, "name")
        .join(other_activity, ["value", "other", "kind"])
        .groupBy("name", "other")
        .agg(
            F.expr("count_if(kind = 'student') AS shared_students"),
            F.expr("count_if(kind = 'center') AS shared_centers"),
            F.expr("count_if(kind = 'month') AS shared_months"),
            F.expr(f"count_if(kind = 'slot' AND ({same_place})) AS shared_sessions"),
            F.expr(f"count_if(kind = 'slot' AND NOT ({same_place})) AS clashes"),
        )
    )


def score_pairs(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each pair with the ``log_odds`` of a match and the contributing ``evidence``."""
    weights = [
        F.when(F.expr(condition), weight).otherwise(0.0)
        for condition, weight in EVIDENCE_WEIGHTS.values()
    ]
    labels = [
        F.when(F.expr(condition), label)
        for label, (condition, _) in EVIDENCE_WEIGHTS.items()
    ]
    return (
        pairs.join(compute_activity_overlap(pairs, activity), ["name", "other"], "left")
        .fillna(0)
        .withColumn("edits", F.levenshtein("name", "other"))
        .withColumn(
            "same_words",
            sorted_distinct_words("name") == sorted_distinct_words("other"),
        )
        .withColumn("log_odds", sum(weights, F.lit(PRIOR_LOG_ODDS)))
        .select(
            "name", "other", "log_odds", F.concat_ws("|", *labels).alias("evidence")
        )
    )


def resolve_people(
    names: DataFrame, activity: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per name, with its resolved ``person`` and whether several people share it.

    Each name is linked only to its best match, so an ambiguous short form cannot merge two
    colleagues. Links always point to a higher-priority name, and the name at the end of a chain is
    the person's canonical name.
    """
    activity = materialize(activity)
    names = materialize(with_activity_stats(names, activity))
    scored_pairs = score_pairs(
        materialize(generate_candidate_pairs(names, aliases)), activity
    )
    matches = scored_pairs.filter("log_odds > 0").withColumn(
        "doubt", -F.col("log_odds")
    )
    links = materialize(top_n_per_key(matches, ["name"], ["doubt", "other"]))
    chains = resolve_chains(links.selectExpr("name AS node", "other AS target"))
    return (
        with_shared_name_signals(names)
        .join(links, "name", "left")
        .join(chains.withColumnRenamed("node", "name"), "name", "left")
        .selectExpr(
            "name AS tidy_name",
            "coalesce(target, name) AS person",
            "in_roster",
            "other AS linked_to",
            "1 / (1 + exp(-log_odds)) AS link_confidence",
            "evidence",
            "students",
            "slots",
            "clashing_slots",
            "conflicting_months",
            "signs <> '' AS several_people",
            "signs",
        )
    )


@job
def teacher_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name variant to a person, and flag names shared by several people."""
    exports, aliases, roster, branch_roster = read_tables(
        spark, data_dir, "raw_export", "teacher_aliases", "roster", "branch_roster"
    )
    names = build_all_normalized_names(exports, aliases, roster, branch_roster)
    return resolve_people(names, extract_name_activity(exports, roster), aliases)
