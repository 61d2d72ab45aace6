"""Streaming sources for existing and new files in the input tables and download folders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from marksdue.errors import NoInputError
from marksdue.filesystem import FileSystem
from marksdue.schemas import TABLE_SCHEMAS, get_schema_ddl
from marksdue.sinks.manifests import ManifestLog
from marksdue.sinks.tables import StoredTable
from marksdue.sources.tables import table_path

BYTES_PER_BATCH = 256 * 2**30
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Arrivals:
    """A streaming source whose rows are read from the micro-batches of ``stream``."""

    stream: DataFrame

    def select(self, columns: Sequence[str]) -> "Arrivals":
        """Read only these columns. Spark cannot prune columns based on the micro-batch handler."""
        return Arrivals(self.stream.select(*columns))

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the data rows for a micro-batch."""
        return batch_df


@dataclass(frozen=True)
class Loads(Arrivals):
    """A source that streams a stored table's manifests, so only committed loads are visible.

    Reloading a date emits all of its rows again. Previously emitted rows are never retracted.
    """

    table: StoredTable
    columns: Sequence[str]

    def select(self, columns: Sequence[str]) -> "Loads":
        """Read only these columns."""
        return replace(self, columns=columns)

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows written by the commits whose manifests are in the micro-batch."""
        version = F.regexp_extract("path", r"([0-9]+)\.json\z", 1).cast("int")
        start_version, end_version = batch_df.agg(
            F.min(version), F.max(version)
        ).first()
        changes_df = (
            self.table.read_changes(start_version, end_version)
            if start_version
            else self.table.read().limit(0)
        )
        return changes_df.select(*self.columns)


def create_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age, in size-limited batches."""
    # By default, a file source skips files more than a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> Arrivals:
    """Stream an input table's files, falling back to commits of the stored table of that name."""
    path = table_path(data_dir, name)
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        table = StoredTable(spark, f"{data_dir}/{name}")
        if not table.exists():
            raise NoInputError(
                f"{data_dir} has no table {name} that a stream could follow"
            )
        reader = create_file_stream_reader(spark, BINARY_FILE_SCHEMA, None).option(
            "pathGlobFilter", "*.json"
        )
        manifests_df = reader.load(ManifestLog(spark, table.path).folder, "binaryFile")
        return Loads(manifests_df.select("path"), table, list(TABLE_SCHEMAS[name]))
    if not fs.is_folder(path):
        # A file source accepts a directory or a glob, but not the literal path of a single file.
        path = table_path(data_dir, f"{{{name}}}")
    return Arrivals(
        create_file_stream_reader(spark, get_schema_ddl(name), bytes_per_batch).parquet(
            path
        )
    )
