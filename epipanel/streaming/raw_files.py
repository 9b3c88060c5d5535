"""Ingest incoming CSV files into a single raw table that supports schema evolution.

The provider's columns are stored as keys of the ``record`` map, so they cannot collide with
``file_id`` and ``ingested_at``. The map holds any number of column names, even those parsed from
files with a missing header line, and a new column never requires rewriting existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    count,
    current_timestamp,
    explode,
    get,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    transform,
    transform_values,
)

from epipanel.ingest.extract import parse_csv_records, with_header
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.sources.tables import stream_source
from epipanel.sources.warehouse import Warehouse
from epipanel.streaming.runner import run_stream


def _with_lower_case_header(files: DataFrame) -> DataFrame:
    lower_case_header = transform("header", lambda name: lower(name))
    return with_header(files).withColumn("header", lower_case_header)


def header_counts(files: DataFrame) -> DataFrame:
    """Return the file count and the lowest file ID for each column name."""
    names = explode(array_distinct(array_remove("header", "")))
    columns = _with_lower_case_header(files).select(
        "file_id", names.alias("column_name")
    )
    return columns.groupBy("column_name").agg(
        count("*").alias("files"), F.min("file_id").alias("first_file_id")
    )


def raw_rows(files: DataFrame) -> DataFrame:
    """Parse each CSV record into a map of its non-empty fields and add an ingestion timestamp."""
    names = array_distinct(array_remove("header", ""))
    positions = map_from_arrays(
        names, transform(names, lambda n: array_position("header", n))
    )
    records = parse_csv_records(
        _with_lower_case_header(repartition_for_parsing(files, "file_id")), positions
    )
    fields = transform_values(
        "places", lambda _, position: get("fields", position.cast("int") - 1)
    )
    non_empty_fields = map_filter(fields, lambda _, field: field != "").alias("record")
    return records.select(
        "file_id", current_timestamp().alias("ingested_at"), non_empty_fields
    )


def with_field_columns(raw_records: DataFrame, *names: str) -> DataFrame:
    """Extract the named fields from the ``record`` map as columns, with null for missing fields."""
    return raw_records.select(
        "file_id", "ingested_at", *(col("record")[n].alias(n) for n in names)
    )


def describe_columns(raw_records: DataFrame, headers: DataFrame) -> DataFrame:
    """Profile each source column, counting the files that contain it and its non-empty rows."""
    names = raw_records.select(explode(map_keys("record")).alias("column_name"))
    non_empty_counts = names.groupBy("column_name").agg(count("*").alias("filled_rows"))
    file_counts = headers.groupBy("column_name").agg(
        F.sum("files").alias("files"), F.min("first_file_id").alias("first_file_id")
    )
    column_stats = file_counts.join(non_empty_counts, "column_name", "left").fillna(
        {"filled_rows": 0}
    )
    return column_stats.withColumn("total_rows", raw_records.agg(count("*")).scalar())


def stream_files_evolving_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming CSV files to a raw table with schema evolution and return column stats."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_table = warehouse.table(
        "bronze.country_files",
        "file_id bigint, ingested_at timestamp, record map<string, string>",
    )
    headers_table = warehouse.table(
        "bronze.country_file_columns",
        "column_name string, files bigint, first_file_id bigint",
    )

    def process_batch(files: DataFrame, version: int) -> None:
        headers_table.append(header_counts(files), version)
        raw_table.append(raw_rows(files), version)

    files = stream_source(spark, source_dir, "global_files", files_per_batch).drop(
        "fetched_at"
    )
    run_stream(
        files,
        warehouse,
        "country_files",
        process_batch,
        [raw_table, headers_table],
        compact=False,
    )
    return describe_columns(raw_table.read(), headers_table.read())
