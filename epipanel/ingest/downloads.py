"""Convert raw provider downloads into the feed tables read by the load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import localtimestamp

from epipanel.ingest.extract import HEADER_FALLBACKS
from epipanel.operators.ranking import with_row_numbers
from epipanel.scratch import materialize
from epipanel.sources.files import (
    FILE_ORDER,
    read_csv,
    read_whole_files,
    with_file_order,
)
from epipanel.sources.json_arrays import split_json_arrays
from epipanel.sources.schemas import COUNTRY_COLUMNS
from epipanel.sources.tables import create_source


def import_country_csv(
    spark: SparkSession, path: str, source_dir: str, multiline: bool = False
) -> DataFrame:
    """Create the country feed from CSV files that share a header, numbering their lines.

    Files are ordered by name. ``multiline`` allows line breaks in quoted fields, but prevents
    Spark from splitting a file across tasks.
    """
    raw_df = read_csv(spark, path, list(COUNTRY_COLUMNS), HEADER_FALLBACKS, multiline)
    lines_df = materialize(
        with_file_order(raw_df).withColumnRenamed("location", "country"), "lines"
    )
    timestamped_df = lines_df.withColumn("fetched_at", localtimestamp())
    numbered_df = with_row_numbers(timestamped_df, "line_id", FILE_ORDER)
    return create_source(numbered_df, source_dir, "global_feed")


def import_state_json(
    spark: SparkSession,
    path: str,
    source_dir: str,
    records_per_response: int | None = None,
) -> DataFrame:
    """Create the state feed from files containing one API response each, ordered by file name.

    By default, each file is read by a single task, is limited to 2 GB, and loads all-or-nothing.
    With ``records_per_response``, files of any size are split in parallel into responses of that
    many records, and only responses affected by corrupt data are quarantined.
    """
    if records_per_response is None:
        raw_df = read_whole_files(spark, path)
        order_cols = ["path"]
    else:
        raw_df = split_json_arrays(spark, path, records_per_response)
        order_cols = ["file_name", "part"]
        raw_df = raw_df.withColumn("fetched_at", localtimestamp())
    responses_df = materialize(raw_df.withColumnRenamed("text", "body"), "responses")
    return create_source(
        with_row_numbers(responses_df, "response_id", order_cols),
        source_dir,
        "state_feed",
    )
