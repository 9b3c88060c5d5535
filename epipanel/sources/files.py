"""CSV and JSON I/O for incoming downloads and the raw copies used as load inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
    when,
)

from epipanel.functions.documents import STRICT_JSON, is_json_object_array

# Sort columns that restore the original row order of the source files.
FILE_ORDER = ("file_name", "block_start", "read_order")

# RFC 4180 quoting, with values preserved verbatim.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable (one task per file), so cap the rows per file.
_CSV_FILE_ROWS = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files, each with a header row, to a new directory."""
    rows.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_FILE_ROWS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    column_aliases: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read the given CSV columns as strings. Empty fields and missing columns are null.

    Columns are resolved by name, because Spark's reader applies an explicit schema by position.
    ``column_aliases`` provides a fallback name for a column missing from the header. The read
    fails unless all files have the same header. Disable ``multiline`` if no field contains a line
    break, so that Spark can split large files across tasks.
    """
    raw_df = spark.read.options(
        **_CSV_DIALECT, multiLine=multiline, enforceSchema=False
    ).csv(path)
    header = set(raw_df.columns)

    def resolve_column(name: str) -> str:
        source_name = name if name in header else (column_aliases or {}).get(name)
        return f"`{source_name}`" if source_name in header else "string(NULL)"

    return raw_df.selectExpr(
        *(f"{resolve_column(name)} AS `{name}`" for name in columns)
    )


def with_file_order(rows: DataFrame) -> DataFrame:
    """Add the ``FILE_ORDER`` columns to a DataFrame read directly from text files."""
    order_cols = [
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return rows.withColumns(dict(zip(FILE_ORDER, order_cols, strict=True)))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row with ``path``, ``fetched_at`` (modification time) and ``text``."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        "path",
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        col("content").cast("string").alias("text"),
    )


def write_json_responses(responses: DataFrame, path: str) -> None:
    """Write API responses as JSON Lines, which is splittable, unlike a single large array.

    Bodies that are arrays of objects are embedded as ``records`` in the ``readable=true/``
    partition. All others are quarantined in ``readable=false/`` as the string ``body``.
    """
    # Line breaks are safe to replace: valid JSON only allows them as whitespace between tokens.
    records_json = format_string(
        '{"response_id":%s,"records":%s}',
        "response_id",
        regexp_replace("body", "[\r\n]", " "),
    )
    body_json = to_json(struct("response_id", "body"))
    flagged_df = responses.withColumn("readable", is_json_object_array("body"))
    lines_df = flagged_df.select(
        "readable", when(col("readable"), records_json).otherwise(body_json)
    )
    lines_df.write.partitionBy("readable").text(path)


def read_json_responses(
    spark: SparkSession, path: str, record_type: str
) -> tuple[DataFrame, DataFrame]:
    """Read the output of :func:`write_json_responses`, parsing records as the given SQL type.

    Return the valid responses with their ``records`` and the malformed ones with their ``body``.
    """
    schema = f"response_id bigint, records array<{record_type}>, body string, readable boolean"
    responses = spark.read.schema(schema).options(**STRICT_JSON).json(path)
    return (
        responses.filter("readable").select("response_id", "records"),
        responses.filter("NOT readable").select("response_id", "body"),
    )
