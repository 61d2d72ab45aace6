"""Decode workbook sheets into rows on the executors."""

from functools import partial
from typing import NamedTuple

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marksdue.errors import ConfigurationError, SchemaError
from marksdue.runtime import materialize, repartition_for_parallelism
from marksdue.sources import xlsx


class DecodedWorkbooks(NamedTuple):
    """Rows from valid workbooks, plus one row with a failure ``reason`` per corrupt workbook."""

    rows: DataFrame
    damaged: DataFrame


def decode_workbooks(
    files_df: DataFrame, layout: xlsx.SheetLayout, column_types: dict[str, str]
) -> DecodedWorkbooks:
    """Decode ``file_bytes`` once on the executors, preserving the other columns of ``files_df``.

    ``column_types`` maps each column name to its data type, in layout order.
    """
    keys_df = files_df.drop("file_bytes")
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    sheet_schema = StructType.fromDDL(
        f"reason string, sheet_name string, line_no bigint, {columns_ddl}"
    )
    schema = StructType(keys_df.schema.fields + sheet_schema.fields)
    decode = partial(xlsx.decode, layout, to_arrow_schema(schema))
    workbooks_df = repartition_for_parallelism(
        files_df.select(*keys_df.columns, "file_bytes"), *keys_df.columns
    )
    try:
        decoded_df = materialize(workbooks_df.mapInArrow(decode, schema))
    except PythonException as error:
        if xlsx.XLRD_REQUIRED_MESSAGE in str(error):
            raise ConfigurationError(xlsx.XLRD_REQUIRED_MESSAGE) from error
        raise
    return DecodedWorkbooks(
        rows=decoded_df.where(F.col("reason").isNull()).drop("reason"),
        damaged=decoded_df.where(F.col("reason").isNotNull()).select(
            *keys_df.columns, "reason"
        ),
    )


def read_lookup_sheet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a manually maintained lookup table from a workbook's first sheet, as strings.

    Headers are case-insensitive and may use spaces instead of underscores. Fail if the table cannot
    be read in full, since missing lookup data would silently produce an incorrect report.
    """
    file_df = spark.read.load(path, "binaryFile").selectExpr(
        "path", "content AS file_bytes"
    )
    if file_df.select("path").isEmpty():
        raise SchemaError(f"cannot read {path}: it is empty")
    layout = xlsx.SheetLayout(dict.fromkeys(columns, str), header_row=1, hand_kept=True)
    decoded = decode_workbooks(file_df, layout, dict.fromkeys(columns, "string"))
    if error_row := decoded.damaged.first():
        raise SchemaError(f"cannot read {path}: {error_row.reason}")
    return decoded.rows.select(*columns)
