"""Extract downloaded data to raw files with a consistent layout, leaving values unchanged."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from epipanel.functions.documents import csv_fields, csv_first_line, csv_lines
from epipanel.operators.frames import with_column_no_pushdown
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.quality.profiles import log_extent
from epipanel.scratch import materialize
from epipanel.sources.files import (
    read_csv,
    read_json_responses,
    write_csv,
    write_json_responses,
)
from epipanel.sources.schemas import COUNTRY_COLUMNS
from epipanel.sources.tables import read_source
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_STATE_RESPONSES = "raw.state_responses"

# The provider's alternative column names, used only when the canonical name is missing.
HEADER_FALLBACKS = {"location": "country"}


def with_header(files: DataFrame) -> DataFrame:
    """Parse each CSV file's first line into a ``header`` array, dropping files without one."""
    files_with_header = with_column_no_pushdown(
        files, "header", csv_first_line("content")
    ).filter("header != ''")
    return files_with_header.withColumn("header", csv_fields(col("header")))


def parse_csv_records(files: DataFrame, column_positions: Column) -> DataFrame:
    """Parse CSV files into one row per data line, with ``file_id``, ``places`` and ``fields``.

    ``column_positions`` is an array of the selected columns' 1-based positions in the file, with 0
    for a missing column. It is stored as ``places`` for use by :func:`get_record_field`.
    """
    files_with_positions = files.select(
        "file_id", column_positions.alias("places"), "content"
    )
    lines = files_with_positions.select(
        "file_id", "places", posexplode(csv_lines("content"))
    )
    records = with_column_no_pushdown(
        lines.filter("pos > 0"), "fields", csv_fields(col("col"))
    )
    return records.drop("pos", "col")


def get_record_field(index: int) -> Column:
    """Return selected column ``index`` from :func:`parse_csv_records`; null if empty or missing."""
    return expr(f"nullif(get(fields, int(places[{index}]) - 1), '')")


def normalize_country_files(files: DataFrame) -> DataFrame:
    """Parse country CSV files into the standard columns as strings, dropping aggregate rows.

    Column positions are resolved from each file's header. Aggregate rows cannot be identified in
    a file without a continent column, so all of its records are kept.
    """

    def find_column_position(name: str) -> Column:
        position = array_position("header", name)
        if name not in HEADER_FALLBACKS:
            return position
        fallback = array_position("header", HEADER_FALLBACKS[name])
        return when(position > 0, position).otherwise(fallback)

    names = list(COUNTRY_COLUMNS)
    continent_index = names.index("continent")
    records = parse_csv_records(
        with_header(repartition_for_parsing(files, "file_id")),
        array(*map(find_column_position, names)),
    )
    is_country = (col("places")[continent_index] == 0) | get_record_field(
        continent_index
    ).isNotNull()
    columns = [get_record_field(index).alias(name) for index, name in enumerate(names)]
    return records.filter(is_country).select("file_id", *columns)


def extract_global_files(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Normalize header drift in the downloaded country files and write one CSV extract."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records = normalize_country_files(read_source(spark, source_dir, "global_files"))
    path = warehouse.files("raw.country_extract").commit(partial(write_csv, records))
    extract = read_csv(spark, path, records.columns)
    log_extent(log, "Country extract", extract, "location")
    return extract.withColumn("file_id", col("file_id").cast("bigint"))


def land_state_responses(responses: DataFrame, warehouse: Warehouse) -> str:
    """Replace the raw copy of the state responses and return its directory path."""
    write = partial(
        write_json_responses, repartition_for_parsing(responses, "response_id")
    )
    return warehouse.files(RAW_STATE_RESPONSES).commit(write)


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count how often each field is present and non-null in the map-typed ``records``."""
    records = responses.select(explode("records").alias("record"))
    fields = records.select(posexplode_outer("record").alias("place", "field", "value"))
    # Each record yields exactly one row with position 0, or a null position if it is empty.
    counts = fields.groupBy("field").agg(
        count("*").alias("records_with_field"),
        count("value").alias("records_with_value"),
        count_if(coalesce("place", lit(0)) == 0).alias("records_begun"),
    )
    counts = materialize(counts, "fields")
    total_records = counts.agg(F.sum("records_begun")).scalar()
    field_counts = counts.filter(isnotnull("field")).drop("records_begun")
    return field_counts.withColumn("total_records", total_records)


def extract_state_responses(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the state API responses as raw JSON files and profile their fields."""
    warehouse = warehouse or Warehouse.scratch(spark)
    path = land_state_responses(read_source(spark, source_dir, "state_feed"), warehouse)
    parsed_responses, _ = read_json_responses(spark, path, "map<string, string>")
    return profile_fields(parsed_responses)
