"""Read folders of downloaded files using the same schemas as the delivered-file tables.

Exports are stored in ``<root>/<site id>/<yyyy-MM-dd>/`` and rosters in ``<root>/<site id>/``. A
single-site chain may omit the site folder, in which case the site ID defaults to 0. Zero-byte
files, often left by failed downloads, are included like any other file.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksdue.errors import NoInputError
from marksdue.filesystem import FileSystem
from marksdue.functions.values import fill_default
from marksdue.operators.filters import filter_equal
from marksdue.runtime import materialize, create_small_df
from marksdue.sources.streams import BINARY_FILE_SCHEMA, create_file_stream_reader
from marksdue.sources.tables import read_table

# File name prefix shared by all exports.
EXPORT_PREFIX = "Pending"

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*(?://[^/]*)?"
_SITE_PATTERN = r"(?s)\A(?:([0-9]{1,18})/)?"
_DATED_FILE_PATTERN = _SITE_PATTERN + r"([0-9]{4}-[0-9]{2}-[0-9]{2})/(.+)\z"
_SITE_FILE_PATTERN = _SITE_PATTERN + r"([^/]+)\z"


def is_export() -> Column:
    """Check that ``file_name`` has the export prefix (case-sensitive) and is not in a subfolder."""
    return F.col("file_name").startswith(EXPORT_PREFIX) & ~F.col("file_name").contains(
        "/"
    )


def read_csv_folders(
    spark: SparkSession, root: str, pattern: str = "*", as_stream: bool = False
) -> DataFrame:
    """Read UTF-8 files from the dated folders under ``root``, in the ``export_files`` schema."""
    files_df = _parse_dated_paths(_files(spark, root, pattern, as_stream))
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files_df.withColumn("file_text", text).drop("content")


def read_workbook_folders(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """Read workbooks from the dated folders under ``root``, in the ``export_workbooks`` schema."""
    return _parse_dated_paths(_files(spark, root, pattern)).withColumnRenamed(
        "content", "file_bytes"
    )


def read_roster_folders(
    spark: SparkSession, root: str, pattern: str = "*.{xls,xlsx}"
) -> DataFrame:
    """Read workbooks from the site folders under ``root``, in the ``roster_workbooks`` schema."""
    files_df = _files(spark, root, pattern).filter(
        F.col("place").rlike(_SITE_FILE_PATTERN)
    )
    return files_df.select(
        _extract_site_id(),
        F.regexp_extract("place", _SITE_FILE_PATTERN, 2).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def read_delivered_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    root: str | None,
    snapshot: date | None = None,
) -> DataFrame:
    """Read delivered files from the folders under ``root`` if given, otherwise from ``table``.

    If ``snapshot`` is given, return only the exports for that date.
    """
    readers = {
        "export_files": read_csv_folders,
        "export_workbooks": read_workbook_folders,
        "roster_workbooks": read_roster_folders,
    }
    files_df = (
        read_table(spark, data_dir, table)
        if root is None
        else readers[table](spark, root)
    )
    return (
        files_df
        if snapshot is None
        else filter_equal(files_df, "snapshot_date", snapshot)
    )


def _parse_dated_paths(files_df: DataFrame) -> DataFrame:
    """Parse path metadata. ``file_id`` hashes the relative path, so it is stable across runs."""
    parsed_df = files_df.select(
        F.xxhash64("place").alias("file_id"),
        _extract_site_id(),
        F.regexp_extract("place", _DATED_FILE_PATTERN, 2)
        .try_cast("date")
        .alias("snapshot_date"),
        F.regexp_extract("place", _DATED_FILE_PATTERN, 3).alias("file_name"),
        "content",
    )
    return parsed_df.filter(F.col("snapshot_date").isNotNull())


def _extract_site_id() -> Column:
    return fill_default(
        F.regexp_extract("place", _SITE_PATTERN, 1).try_cast("bigint"), 0
    ).alias("site_id")


def _files(
    spark: SparkSession, root: str, pattern: str, as_stream: bool = False
) -> DataFrame:
    """Read each matching file's ``content`` and its path relative to ``root`` (``place``).

    The path comes from file metadata, so Spark pushes filters on site, date or name down to the
    file listing and never opens the pruned files.
    """
    fs = FileSystem(spark, root)
    if not fs.is_folder(root):
        raise NoInputError(f"there is no folder {root}")
    base_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", fs.absolute(root)).rstrip("/")

    def to_relative_path(uri_column: str) -> Column:
        # Escape plus signs: they are literal in a path, but url_decode converts them to spaces.
        path = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
        path = F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, "")
        return F.substr(path, F.lit(len(base_path) + 2)).alias("place")

    reader = (
        create_file_stream_reader(spark, BINARY_FILE_SCHEMA)
        if as_stream
        else spark.read
    )
    raw_df = reader.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files_df = raw_df.select(to_relative_path("_metadata.file_path"), "content")
    if as_stream:
        return files_df
    # The scan skips zero-byte files, so recover them from Spark's file index.
    listed_df = create_small_df(spark, zip(raw_df.inputFiles()), "uri string").select(
        to_relative_path("uri")
    )
    zero_byte_df = materialize(
        listed_df.join(files_df.select("place").hint("merge"), "place", "left_anti")
    )
    return (
        files_df
        if zero_byte_df.isEmpty()
        else files_df.union(zero_byte_df.withColumn("content", F.lit(b"")))
    )
