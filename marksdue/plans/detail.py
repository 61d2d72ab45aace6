"""The area report detail: student rows aggregated into cleaned sessions, joined to the roster."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.functions.dates import parse_timestamp
from marksdue.functions.sessions import session_identifier
from marksdue.functions.values import prevent_inlining
from marksdue.operators.filters import drop_null_keys, filter_not_equal
from marksdue.operators.joins import (
    flag_listed,
    join_roster,
    apply_per_distinct_key,
    with_clean_names,
    exclude_listed,
)
from marksdue.operators.ordering import number_rows
from marksdue.runtime import run_concurrently, materialize
from marksdue.schemas import (
    ASSIGNMENT_COLUMNS,
    RAW_SESSION_KEY,
    STAFF_APPOINTMENT,
    TABLE_SCHEMAS,
    require_columns,
)
from marksdue.sources.tables import Runs, read_exports, read_table

DETAIL_FIELDS = ["teacher", "class_ts", "start_time", "class_type", *ASSIGNMENT_COLUMNS]
DETAIL_COLUMNS = ["row_no", *DETAIL_FIELDS]
# Sort order of the detail table. The last two columns are only tie-breakers.
DETAIL_ORDER = [
    "teacher_area",
    "teacher_center",
    "teacher",
    "class_ts",
    "src_order",
    "teacher_position",
]


@dataclass(frozen=True)
class CleaningRules:
    """Configuration and reference data for building the detail from the export rows."""

    runs: Runs
    roster: DataFrame
    aliases: DataFrame
    excluded_sessions: DataFrame
    date_format: str | None = None

    def __post_init__(self):
        require_columns(
            self.roster,
            ["roster_month", "roster_name", *ASSIGNMENT_COLUMNS],
            "the roster",
        )
        require_columns(
            self.aliases, TABLE_SCHEMAS["teacher_aliases"], "the alias list"
        )
        require_columns(
            self.excluded_sessions, ["session_id"], "the list of excluded sessions"
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, **given) -> "CleaningRules":
        """Load the rules from the input tables, except for those overridden in ``given``."""
        readers = {
            "runs": partial(Runs.read, spark, data_dir),
            "roster": partial(read_table, spark, data_dir, "roster"),
            "aliases": partial(read_table, spark, data_dir, "teacher_aliases"),
            "excluded_sessions": partial(
                read_table, spark, data_dir, "excluded_sessions"
            ),
        }
        to_load = {
            name: reader for name, reader in readers.items() if name not in given
        }
        return cls(
            **given, **dict(zip(to_load, run_concurrently(spark, to_load.values())))
        )


def raw_sessions(exports: DataFrame) -> DataFrame:
    """Aggregate by snapshot and raw session key, with the minimum ``src_order`` and a row count.

    This runs before any cleaning, so two spellings of a teacher's name produce two sessions. It is
    also the only step that processes every student row, and it pre-aggregates before the shuffle.
    """
    group_keys = ["snapshot_date", *RAW_SESSION_KEY]
    return (
        require_columns(exports, [*group_keys, "src_order"], "the export")
        .groupBy(*group_keys)
        .agg(F.min("src_order").alias("src_order"), F.count("*").alias("export_rows"))
    )


def filter_taught_sessions(rows: DataFrame) -> DataFrame:
    """Drop staff appointments and rows without a teacher, since no marks are due for them."""
    return drop_null_keys(
        filter_not_equal(rows, "class_type", STAFF_APPOINTMENT), "teacher"
    )


def with_class_ts(rows: DataFrame, date_format: str | None = None) -> DataFrame:
    """Add ``class_ts``, which is null where ``class_date`` is missing or unparseable."""
    class_ts = parse_timestamp(F.col("class_date"), date_format)
    return rows.withColumn("class_ts", prevent_inlining(class_ts))


def enrich_sessions(sessions: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add canonical names, roster assignments, timestamps and IDs to the runs' taught sessions.

    Session exclusions are not applied here.
    """
    runs = rules.runs

    def attach_assignments(teachers: DataFrame) -> DataFrame:
        cleaned = with_clean_names(teachers, rules.aliases).drop("tidy_name", "aliased")
        return join_roster(cleaned, runs.select_months(rules.roster))

    run_sessions = runs.with_roster_month(filter_taught_sessions(runs.select(sessions)))
    assigned = apply_per_distinct_key(
        run_sessions, ["teacher", "roster_month"], attach_assignments
    )
    enriched = with_class_ts(assigned, rules.date_format)
    return enriched.withColumn("session_id", session_identifier("class_ts"))


def flag_excluded(sessions: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add an ``excluded`` flag for sessions that are listed as closed but are still exported."""
    return flag_listed(sessions, "session_id", rules.excluded_sessions, "excluded")


def detail_rows(exports: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the detail without row numbers, avoiding a sort for jobs that only need counts."""
    enriched = enrich_sessions(raw_sessions(exports), rules)
    return exclude_listed(enriched, "session_id", rules.excluded_sessions)


def _build_flagged_sessions(sessions: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply ``enrich_sessions`` and add the ``excluded`` and ``bad_date`` flags."""
    # The distinct-name lookup and any sort sampling each scan the input, so materialize it to
    # read the exports only once.
    materialized = materialize(
        filter_taught_sessions(rules.runs.select(sessions)).drop("export_rows")
    )
    bad_date = F.col("class_date").isNotNull() & F.col("class_ts").isNull()
    return flag_excluded(enrich_sessions(materialized, rules), rules).withColumn(
        "bad_date", bad_date
    )


def unnumbered_detail(exports: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows of ``numbered_detail`` unordered and without ``row_no``, avoiding a sort."""
    flagged = _build_flagged_sessions(raw_sessions(exports).drop("src_order"), rules)
    included = flagged.filter(~F.col("excluded"))
    return materialize(included.select("snapshot_date", *DETAIL_FIELDS, "bad_date"))


def numbered_detail(exports: DataFrame, rules: CleaningRules) -> DataFrame:
    """Build the detail in report order, with ``row_no`` and a ``bad_date`` flag for parse failures.

    Excluded sessions are filtered out after numbering, so adding an exclusion leaves a gap
    instead of renumbering the remaining rows.
    """
    flagged = _build_flagged_sessions(raw_sessions(exports), rules)
    projected = flagged.select(
        "snapshot_date", *DETAIL_FIELDS, "src_order", "excluded", "bad_date"
    )
    numbered = number_rows(projected, DETAIL_ORDER, "row_no")
    return numbered.filter(~F.col("excluded")).select(
        "snapshot_date", *DETAIL_COLUMNS, "bad_date"
    )


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CleaningRules]:
    """Read the export rows and the cleaning rules concurrently."""
    readers = [
        partial(reader, spark, data_dir)
        for reader in (read_exports, CleaningRules.read)
    ]
    return tuple(run_concurrently(spark, readers))


def read_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs and build the unnumbered detail for every run."""
    return detail_rows(*read_inputs(spark, data_dir))


@job
def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area report's numbered detail for every run."""
    return numbered_detail(*read_inputs(spark, data_dir)).drop("bad_date")
