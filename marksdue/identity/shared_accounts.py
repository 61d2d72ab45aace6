"""Attribute sessions booked on a shared account to the teachers who taught them.

A session's candidates are all of its students' teachers who were not in another class at that
time, plus the most frequent available teacher at its center. A model ranks the candidates. It is
trained on sessions from personal accounts, by masking the teacher on some days and predicting them
from the remaining days.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.errors import ConfigurationError
from marksdue.functions.dates import month_key
from marksdue.functions.values import fill_default, sum_if
from marksdue.history.listings import listings
from marksdue.models.classifier import fit_classifier, log_odds, probability
from marksdue.models.scores import record_accuracy
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by
from marksdue.operators.joins import flag_listed, join_lookup
from marksdue.operators.ordering import number_rows
from marksdue.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    resolve_output_dir,
    get_shuffle_partitions,
)
from marksdue.schemas import RAW_SESSION_KEY, SESSION_KEY
from marksdue.sources.tables import periods, read_tables

# The roster area that identifies shared accounts.
SHARED_AREA = "Shared Account"
# A student code that yields more session-teacher pairs than this is salted across several tasks.
PAIRS_PER_SALT = 100_000
# Mask whole days, because a session recorded under two spellings would otherwise leak its label.
# The interval is not a multiple of seven, so the mask rotates through all weekdays.
MASK_INTERVAL_DAYS = 8
# One in this many masked time slots is held out from training to measure accuracy.
TEST_SPLIT_MODULUS = 4

FEATURES = {
    "known_students": "students",
    "any_known_student": "students > 0",
    # Log-likelihood of the teacher seeing exactly these returning students and this many new ones.
    "reunions": "students * ln((1 - novelty) / (following + 1))",
    "newcomers": "(class_size - students) * ln(novelty)",
    "center_standing": "sqrt(center_votes)",
    "workload": "ln(1 + seats)",
    "on_roster": "employed",
}
# The best candidate's score, in absolute terms and relative to the other candidates.
CONFIDENCE_FEATURES = {
    "strength": "best.odds / (1 + best.odds)",
    "lead": "best.odds / all_odds",
}

_EVIDENCE_KEY = ["witness", "is_student"]
_TIME_SLOT_COLUMNS = ["class_day", "start_time"]


class Ranker(NamedTuple):
    """Expressions for a candidate's ``odds`` and the ``confidence`` in a session's top choice."""

    odds: Column
    confidence: Column


def find_shared_accounts(roster: DataFrame) -> DataFrame:
    """Return the roster names, as ``teacher``, whose latest non-null area is ``SHARED_AREA``."""
    shared_month = F.when(F.col("teacher_area") == SHARED_AREA, F.col("roster_month"))
    return (
        roster.filter("teacher_area IS NOT NULL")
        .groupBy(F.col("roster_name").alias("teacher"))
        .agg((F.max(shared_month) == F.max("roster_month")).alias("still_shared"))
        .filter("still_shared")
        .select("teacher")
    )


def get_employment_periods(roster: DataFrame) -> DataFrame:
    """Return each ``candidate``'s ``joined_in`` and ``left_after`` (null if still listed) month."""
    last_month = F.max("roster_month")
    has_left = ~last_month.isin(periods(roster, "roster_month")[-1:])
    return roster.groupBy(F.col("roster_name").alias("candidate")).agg(
        F.min("roster_month").alias("joined_in"),
        F.when(has_left, last_month).alias("left_after"),
    )


def build_session_evidence(
    exports: DataFrame, aliases: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return one row per session and ``witness`` (student, center or null), flagged ``shared``."""
    unpivot_expr = "stack(2, code, true, center_name, false) AS (witness, is_student)"
    raw_rows = exports.select(*RAW_SESSION_KEY, "code", "center_name").distinct()
    evidence = (
        listings(raw_rows, aliases).selectExpr(*SESSION_KEY, unpivot_expr).distinct()
    )
    return flag_listed(evidence, "teacher", find_shared_accounts(roster), "shared")


def compute_teacher_shares(history: DataFrame) -> DataFrame:
    """Count ``sessions`` per student or center and ``candidate``, with the teacher's ``share``."""
    candidate = F.col("teacher").alias("candidate")
    session_counts = materialize(
        count_by(drop_null_keys(history, "witness"), [*_EVIDENCE_KEY, candidate])
    )
    totals = session_counts.groupBy(*_EVIDENCE_KEY).agg(
        F.sum("sessions").alias("total")
    )
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    share = F.expr("CAST(sessions / total AS decimal(14, 12))")
    return (
        join_lookup(session_counts, totals, _EVIDENCE_KEY)
        .withColumn("share", share)
        .drop("total")
    )


def join_student_teachers(targets: DataFrame, teacher_shares: DataFrame) -> DataFrame:
    """Join each student of a target session to all of that student's teachers.

    Skewed student codes are salted by their join output size, which input row counts understate.
    """
    students, teachers = targets.filter("is_student"), teacher_shares.filter(
        "is_student"
    ).drop("is_student")
    session_counts = count_by(students, ["witness"], "ours")
    teacher_counts = count_by(teachers, ["witness"], "theirs")
    required_salts = F.ceil(F.col("ours") * F.col("theirs") / PAIRS_PER_SALT).alias(
        "salts"
    )
    hot_keys = (
        session_counts.join(teacher_counts, "witness")
        .select("witness", required_salts)
        .filter("salts > 1")
    )
    hot_keys, num_salts = broadcast_if_small(hot_keys), fill_default("salts", 1)
    students, teachers = (
        side.join(hot_keys, "witness", "left") for side in (students, teachers)
    )
    students = students.withColumn("salt", F.pmod(F.xxhash64(*SESSION_KEY), num_salts))
    teachers = teachers.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_key = ["witness", "salt"]
    num_partitions = get_shuffle_partitions(targets.sparkSession)
    students, teachers = (
        side.drop("salts").repartition(num_partitions, *join_key)
        for side in (students, teachers)
    )
    return students.join(teachers.hint("merge"), join_key).drop("salt")


def find_top_available_teachers(
    slots: DataFrame, teacher_shares: DataFrame, busy_slots: DataFrame
) -> DataFrame:
    """Return the most frequent available teacher for each ``witness`` and time in ``slots``.

    Teachers are checked in rank order in exponentially growing batches, so the cost per slot scales
    with the number of busy teachers rather than the total number of teachers.
    """
    by_sessions = teacher_shares.select(
        *_EVIDENCE_KEY, (-F.col("sessions")).alias("fewer"), "candidate"
    )
    ranking = number_rows(by_sessions, by_sessions.columns, "rank", per=None)
    rank_bounds = ranking.groupBy(*_EVIDENCE_KEY).agg(
        F.min("rank").alias("next"), F.max("rank").alias("last")
    )
    pending = join_lookup(slots, rank_bounds, _EVIDENCE_KEY, "inner")
    results = []
    batch_size = 8
    while not results or not pending.isEmpty():
        ranks = F.expr(f"explode(sequence(next, least(next + {batch_size} - 1, last)))")
        batch = join_lookup(
            pending.withColumn("rank", ranks), ranking.drop(*_EVIDENCE_KEY), ["rank"]
        )
        batch = batch.join(
            busy_slots.withColumn("busy", F.lit(True)), busy_slots.columns, "left"
        )
        best = F.min_by("candidate", F.when(F.isnull("busy"), F.col("rank"))).alias(
            "candidate"
        )
        batch_result = materialize(batch.groupBy(*pending.columns).agg(best))
        results.append(
            drop_null_keys(batch_result, "candidate").select(
                *slots.columns, "candidate"
            )
        )
        pending = batch_result.filter(
            f"candidate IS NULL AND next + {batch_size} <= last"
        ).drop("candidate")
        pending = pending.withColumn("next", F.col("next") + batch_size)
        batch_size = batch_size * 8
    return reduce(DataFrame.union, results)


def compute_teacher_student_stats(teacher_shares: DataFrame) -> DataFrame:
    """Return each ``candidate``'s distinct student count, total ``seats`` and ``novelty``.

    ``seats`` counts student-session pairs. ``novelty`` is the Good-Turing estimate of the
    probability that the next student is new, based on the students seen exactly once.
    """
    is_student = F.col("is_student")
    seats = sum_if(is_student, "sessions")
    singletons = F.count_if(is_student & (F.col("sessions") == 1))
    return teacher_shares.groupBy("candidate").agg(
        F.count_if(is_student).alias("following"),
        seats.alias("seats"),
        ((singletons + 1) / (seats + 2)).alias("novelty"),
    )


def generate_candidates(
    targets: DataFrame, history: DataFrame, employment: DataFrame
) -> DataFrame:
    """Return one row per target session and ``candidate``, with the ``FEATURES`` of the pair.

    ``targets`` and ``history`` both hold rows from ``build_session_evidence``. Candidates' teaching
    activity is taken only from ``history``.
    """
    teacher_shares = materialize(compute_teacher_shares(history))
    is_student = F.col("is_student")
    busy_slots = history.select(
        F.col("teacher").alias("candidate"), *_TIME_SLOT_COLUMNS
    ).distinct()
    teacher_stats = compute_teacher_student_stats(teacher_shares).join(
        employment, "candidate", "left"
    )
    targets = drop_null_keys(targets, "witness")
    class_sizes = targets.groupBy(*SESSION_KEY).agg(
        F.count_if(is_student).alias("class_size")
    )
    month = month_key("class_day")
    is_employed = month.between(F.col("joined_in"), F.coalesce("left_after", month))

    candidate_key = [*SESSION_KEY, "candidate"]
    slot_key = [*_EVIDENCE_KEY, *_TIME_SLOT_COLUMNS]
    student_matches = join_student_teachers(targets, teacher_shares)
    student_matches = materialize(
        student_matches.join(busy_slots, busy_slots.columns, "left_anti")
    )
    center_shares = teacher_shares.filter(~is_student)
    center_targets = join_lookup(
        targets,
        center_shares.select(*_EVIDENCE_KEY).distinct(),
        _EVIDENCE_KEY,
        "left_semi",
    )
    available = find_top_available_teachers(
        center_targets.select(*slot_key).distinct(), center_shares, busy_slots
    )
    candidates = (
        center_targets.join(available, slot_key)
        .select(candidate_key)
        .union(student_matches.select(candidate_key))
    )
    center_matches = candidates.distinct().join(center_targets, SESSION_KEY)
    center_matches = join_lookup(
        center_matches, center_shares, [*_EVIDENCE_KEY, "candidate"], "inner"
    )
    return (
        student_matches.unionByName(center_matches)
        .groupBy(*candidate_key)
        .agg(
            F.count_if(is_student).alias("students"),
            sum_if(is_student, "share").cast("double").alias("student_votes"),
            sum_if(~is_student, "share").cast("double").alias("center_votes"),
        )
        .transform(join_lookup, teacher_stats, ["candidate"])
        .transform(join_lookup, class_sizes, SESSION_KEY)
        .withColumn("employed", fill_default(is_employed, False))
        .withColumns(
            {name: F.expr(formula).cast("double") for name, formula in FEATURES.items()}
        )
    )


def select_best_candidates(candidates: DataFrame, odds: Column) -> DataFrame:
    """Return the ``best`` candidate for each session, with its ``CONFIDENCE_FEATURES``.

    Student counts and votes break ties in the odds, which are all equal without training data.
    """
    sort_columns = [
        odds.alias("odds"),
        "students",
        "student_votes",
        "center_votes",
        "candidate",
    ]
    ranked = candidates.groupBy(*SESSION_KEY).agg(
        F.max(F.struct(sort_columns)).alias("best"),
        F.sum(odds).alias("all_odds"),
        F.count("*").alias("candidates"),
    )
    return ranked.withColumns(
        {name: F.expr(formula) for name, formula in CONFIDENCE_FEATURES.items()}
    )


def train_ranker(candidates: DataFrame) -> Ranker:
    """Train a ranker on sessions whose ``teacher`` is the ground truth.

    The first model scores each candidate independently, so a second model calibrates the
    probability that the top choice is correct.
    """
    examples = candidates.withColumn("held", F.expr("candidate = teacher"))
    score = log_odds(fit_classifier(examples, list(FEATURES), "held"), list(FEATURES))
    # Clamp the score, or a class of thousands would get odds of zero or infinity.
    odds = F.exp(F.greatest(F.lit(-600.0), F.least(score, F.lit(600.0))))
    predictions = select_best_candidates(candidates, odds).withColumn(
        "right", F.expr("best.candidate = teacher")
    )
    calibration = fit_classifier(
        materialize(predictions), list(CONFIDENCE_FEATURES), "right"
    )
    return Ranker(odds, probability(calibration, list(CONFIDENCE_FEATURES)))


def predict_teachers(
    targets: DataFrame, candidates: DataFrame, ranker: Ranker
) -> DataFrame:
    """Return one row per target session, with its top-ranked candidate if it has any."""
    students = F.col("best.students")
    basis = (
        F.when(students > 0, "students").when(students == 0, "center").otherwise("none")
    )
    sessions = targets.select(*SESSION_KEY).distinct()
    return sessions.join(
        select_best_candidates(candidates, ranker.odds), SESSION_KEY, "left"
    ).select(
        *SESSION_KEY,
        F.col("best.candidate").alias("suggested_teacher"),
        ranker.confidence.alias("confidence"),
        basis.alias("basis"),
        fill_default(students, 0).alias("shared_students"),
        fill_default("candidates", 0).alias("candidates"),
    )


def attribute_sessions(
    exports: DataFrame,
    aliases: DataFrame,
    roster: DataFrame,
    out: str,
    hide_every_days: int = MASK_INTERVAL_DAYS,
) -> DataFrame:
    """Suggest a teacher for each shared-account session, and record the accuracy in ``out``.

    The model is trained on personal-account sessions from one day in every ``hide_every_days``.
    """
    if hide_every_days < 2:
        raise ConfigurationError(
            "some days must stay unhidden, to trace the hidden ones from"
        )
    spark = exports.sparkSession
    evidence = materialize(build_session_evidence(exports, aliases, roster))
    employment = get_employment_periods(roster)
    shared = evidence.filter("shared")
    personal = evidence.filter("NOT shared AND teacher <> ''")
    is_masked = F.unix_date("class_day") % hide_every_days == 0
    is_test = F.hash("class_day", "start_time") % TEST_SPLIT_MODULUS == 0

    def materialize_candidates(targets: DataFrame, history: DataFrame) -> DataFrame:
        return materialize(generate_candidates(targets, history, employment))

    def train() -> Ranker:
        labeled_candidates = materialize_candidates(
            personal.filter(is_masked), personal.filter(~is_masked)
        )
        ranker = train_ranker(labeled_candidates.filter(~is_test))
        test_predictions = predict_teachers(
            personal.filter(is_masked & is_test), labeled_candidates, ranker
        )
        record_accuracy(test_predictions, "teacher", "suggested_teacher", out)
        return ranker

    ranker, candidates = run_concurrently(
        spark, [train, partial(materialize_candidates, shared, personal)]
    )
    suggestions = predict_teachers(shared, candidates, ranker)
    return suggestions.withColumnRenamed("teacher", "shared_account")


@job
def shared_account_attribution(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    hide_every_days: int = MASK_INTERVAL_DAYS,
) -> DataFrame:
    """Suggest the teacher responsible for the marks of each session booked on a shared account."""
    tables = read_tables(spark, data_dir, "raw_export", "teacher_aliases", "roster")
    return attribute_sessions(
        *tables, resolve_output_dir(spark, out, "attribution"), hide_every_days
    )
