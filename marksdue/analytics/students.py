"""Backlog analytics for students who are waiting for marks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.catalog import job
from marksdue.history.calendar import SnapshotCalendar
from marksdue.history.listings import listings, filter_trackable_rows
from marksdue.operators.columns import union_by_name
from marksdue.operators.filters import drop_null_keys
from marksdue.operators.grouping import count_by, aggregate_with_local_combine
from marksdue.schemas import RAW_SESSION_KEY, SESSION_KEY
from marksdue.sources.tables import periods, read_exports, read_tables

MIX_DIMENSIONS = ["channel", "class_type", "service_type"]


def summarize_student_backlog(exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the latest name and the all-time and open session counts for each student code."""
    last_snapshot = SnapshotCalendar(periods(exports)).last
    listing = F.struct("snapshot_date", "src_order", "first_name", "last_name")
    latest_listing = F.max("latest").alias("latest")
    raw_sessions = (
        exports.filter(F.col("code").isNotNull())
        .groupBy("code", *RAW_SESSION_KEY)
        .agg(F.max(listing).alias("latest"))
    )
    is_open = F.col("latest.snapshot_date") == last_snapshot
    per_teacher = (
        listings(raw_sessions, aliases)
        .groupBy("code", *SESSION_KEY)
        .agg(latest_listing)
        .groupBy("code", "teacher")
        .agg(
            latest_listing,
            F.count("*").alias("sessions"),
            F.count_if(is_open).alias("open_sessions"),
            F.min(F.when(is_open, F.col("class_day"))).alias("open_since"),
        )
    )
    oldest_open = F.min(
        F.when(F.col("open_sessions") > 0, F.struct("open_since", "teacher"))
    )
    return per_teacher.groupBy("code").agg(
        F.max("latest").first_name.alias("first_name"),
        F.max("latest").last_name.alias("last_name"),
        F.sum("sessions").alias("sessions"),
        F.count("*").alias("teachers"),
        F.sum("open_sessions").alias("open_sessions"),
        oldest_open.open_since.alias("oldest_open_day"),
        oldest_open.teacher.alias("oldest_open_teacher"),
    )


def get_first_row_per_session(exports: DataFrame) -> DataFrame:
    """Return the first row per snapshot and raw session key, with row and student counts."""
    keys = ["snapshot_date", *RAW_SESSION_KEY]
    value_cols = ["channel", "level_unit", "service_type", "center_name"]

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return (
            # min(struct) forces a sort aggregate; a leading hash key resolves most comparisons.
            df.groupBy(F.xxhash64(*keys).alias("lead"), *keys, "code")
            .agg(
                F.min(F.struct("src_order", *value_cols)).alias("first"),
                F.count("*").alias("rows"),
            )
            .groupBy("lead", *keys)
            .agg(
                F.min("first").alias("first"),
                F.sum("rows").alias("export_rows"),
                F.count("code").alias("students"),
            )
            .select("*", "first.*")
            .select("src_order", *keys, *value_cols, "export_rows", "students")
        )

    return aggregate_with_local_combine(exports, keys, aggregate_sessions)


def build_class_mix_cube(exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count listings, sessions and students per snapshot over a cube of ``MIX_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the rolled-up columns: 4, 2 and 1 in ``MIX_DIMENSIONS`` order.
    """
    raw_keys = ["snapshot_date", "channel", "service_type", *RAW_SESSION_KEY]
    sessions = listings(exports.select(raw_keys).distinct(), aliases)
    trackable_rows = filter_trackable_rows(exports)
    row_counts = count_by(
        trackable_rows,
        ["snapshot_date", F.array(F.struct(MIX_DIMENSIONS)).alias("mixes")],
        "export_rows",
    )
    mix_set_counts = union_by_name(
        row_counts,
        _count_by_mix_set(sessions, SESSION_KEY, "sessions"),
        _count_by_mix_set(drop_null_keys(trackable_rows, "code"), ["code"], "students"),
    )
    measures = ["export_rows", "sessions", "students"]
    masked_dimensions = {
        dimension: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(dimension))
        for bit, dimension in enumerate(reversed(MIX_DIMENSIONS))
    }
    return (
        mix_set_counts.select("*", F.inline("mixes"))
        .withColumn(
            "rolled_up", F.explode(F.lit(list(range(2 ** len(MIX_DIMENSIONS)))))
        )
        .withColumns(masked_dimensions)
        # Count each mix set once per group, even if several of its combinations map to that group.
        .distinct()
        .groupBy("snapshot_date", "rolled_up", *MIX_DIMENSIONS)
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .fillna(0, measures)
    )


def _count_by_mix_set(
    df: DataFrame, entity_keys: list[str], count_col: str
) -> DataFrame:
    """Count sessions or students by ``mixes``, their set of ``MIX_DIMENSIONS`` combinations.

    Entities with the same set belong to the same cube groups, so only the few distinct sets need
    to be expanded across the eight grouping sets. A distinct count in a cube would instead
    shuffle every row eight times.
    """
    keys = ["snapshot_date", *entity_keys]
    mixes = F.sort_array(F.collect_set(F.struct(MIX_DIMENSIONS))).alias("mixes")
    return count_by(df.groupBy(keys).agg(mixes), ["snapshot_date", "mixes"], count_col)


@job
def student_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each student's number of unmarked classes and the date of the oldest."""
    return summarize_student_backlog(
        *read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    )


@job
def session_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first export row of each session, with the number of waiting students."""
    return get_first_row_per_session(read_exports(spark, data_dir))


@job
def class_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open sessions and waiting students by channel, class type and service type."""
    return build_class_mix_cube(
        *read_tables(spark, data_dir, "raw_export", "teacher_aliases")
    )
