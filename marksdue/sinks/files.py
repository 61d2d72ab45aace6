"""Write each row as a separate binary file, which Spark's built-in writers do not support."""

import re
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from marksdue.filesystem import FileSystem


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's binary ``content`` to ``<root>/<place>`` from the executors.

    Target paths should not already exist. Each file is written under a temporary name and then
    renamed, so a failed or retried task never leaves a partial file at the target path.
    """
    # PyArrow uses the s3 scheme where Hadoop uses s3a.
    uri = re.sub(r"\As3a:", "s3:", FileSystem(files.sparkSession, root).uri(root))

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for relative_path, content in rows:
            if ".." in relative_path.split("/"):
                raise ValueError(f"{relative_path} would lie outside {uri}")
            parent_dir = f"{base_path}/{relative_path}".rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            filesystem.move(temp_path, f"{base_path}/{relative_path}")

    files.select("place", "content").foreachPartition(write_partition)
