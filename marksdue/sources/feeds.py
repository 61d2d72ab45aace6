"""Map the four exports in a folder to the offline and online channels.

All four are downloaded under the same name, so the browser's numeric suffix identifies each one.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.errors import ConfigurationError
from marksdue.functions.text import join_sorted_with_pipe
from marksdue.functions.values import lookup
from marksdue.operators.joins import join_lookup
from marksdue.schemas import FOLDER_KEY
from marksdue.sources.folders import EXPORT_PREFIX

EXPORT_NAME = "Pending List"
# Maps each download's file name suffix to its channel.
CHANNEL_BY_SUFFIX = {
    "": "offline",
    " (1)": "offline",
    " (2)": "online",
    " (3)": "online",
}


def get_channels_by_file_name(export_name: str = EXPORT_NAME) -> dict[str, str]:
    """Map each of the four export file names, without the extension, to its channel."""
    if not export_name.startswith(EXPORT_PREFIX):
        raise ConfigurationError(f"the name of an export starts with {EXPORT_PREFIX!r}")
    return {
        export_name + suffix: channel_name
        for suffix, channel_name in CHANNEL_BY_SUFFIX.items()
    }


def get_expected_files(extension: str, export_name: str = EXPORT_NAME) -> list[str]:
    """Return the four file names required for a folder to be complete."""
    return [f"{name}.{extension}" for name in get_channels_by_file_name(export_name)]


def channel(export_name: str = EXPORT_NAME) -> Column:
    """Return the channel for ``file_name``, or null if it is not one of the four exports."""
    return lookup(
        F.regexp_replace("file_name", r"\.(?:csv|xlsx?)\z", ""),
        get_channels_by_file_name(export_name),
    )


def find_incomplete_folders(
    files_df: DataFrame,
    expected_files: Collection[str],
    corrupt_df: DataFrame | None = None,
) -> DataFrame:
    """Return the folders that lack expected files, listing those files in ``missing_files``.

    A file whose ``file_id`` appears in ``corrupt_df`` counts as missing.
    """
    is_valid = F.col("file_name").isin(list(expected_files))
    if corrupt_df is not None:
        files_df = files_df.join(
            corrupt_df.select("file_id", "reason"), "file_id", "left"
        )
        is_valid &= F.col("reason").isNull()
    present = F.collect_set(F.when(is_valid, F.col("file_name")))
    missing = join_sorted_with_pipe(
        F.array_except(F.lit(list(expected_files)), present)
    )
    return (
        files_df.groupBy(*FOLDER_KEY)
        .agg(missing.alias("missing_files"))
        .filter("missing_files <> ''")
    )


def assign_channels(
    lines_df: DataFrame, incomplete_df: DataFrame, export_name: str = EXPORT_NAME
) -> DataFrame:
    """Replace ``file_name`` with ``channel`` and drop rows from incomplete folders."""
    labelled_df = lines_df.withColumn("channel", channel(export_name)).drop("file_name")
    return join_lookup(labelled_df, incomplete_df, FOLDER_KEY, "left_anti")
