"""Parse, validate and load the country CSV feed."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    localtimestamp,
    when,
)

from epipanel.functions.numbers import clip_negative
from epipanel.functions.parsing import parse_iso_date, parse_measure
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.quality.profiles import log_extent
from epipanel.session import run_in_parallel
from epipanel.sources.files import read_csv, write_csv
from epipanel.sources.schemas import (
    COUNTRY_COLUMNS,
    COUNTRY_MEASURES,
    DAILY_COUNTS,
    LINE_ORDER,
    to_ddl,
)
from epipanel.sources.tables import operational_table, read_source
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum lengths of the operational table's string columns.
MAX_NAME_LENGTH = 100
MAX_CONTINENT_LENGTH = 50

FEED_FIELDS = ("country", "continent", "date", *COUNTRY_MEASURES)
LOADED_COLUMNS = {**LINE_ORDER, **COUNTRY_COLUMNS}


def filter_country_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out multi-country aggregates, which have no continent."""
    return lines_df.filter(col("continent") != "")


def get_constraint_violations() -> dict[str, Column]:
    """Map each validated field to an expression giving the violated rule, or null if valid."""

    def is_missing(field: str) -> Column:
        return isnull(field) | (col(field) == "")

    return {
        "country": when(is_missing("country"), "missing").when(
            length("country") > MAX_NAME_LENGTH, "too_long"
        ),
        "continent": when(length("continent") > MAX_CONTINENT_LENGTH, "too_long"),
        "date": when(is_missing("date"), "missing").when(
            parse_iso_date(col("date")).isNull(), "bad_date"
        ),
    }


def _is_loadable() -> Column:
    return coalesce(*get_constraint_violations().values()).isNull()


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines that pass validation into typed columns.

    Unparseable measures become null. Negative daily counts are corrections to earlier days and
    are clipped to 0, which also satisfies the table's non-negative constraint.
    """
    valid_df = filter_country_lines(lines_df).filter(_is_loadable())
    parsed_df = valid_df.select(
        "line_id",
        col("country").alias("location"),
        "continent",
        col("date").try_cast("date").alias("date"),
        *(
            parse_measure(name, data_type).alias(name)
            for name, data_type in COUNTRY_MEASURES.items()
        ),
    )
    return parsed_df.withColumns({name: clip_negative(name) for name in DAILY_COUNTS})


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return raw lines that violate a constraint, with a ``reason`` such as ``date: missing``."""
    reasons = [
        concat(lit(f"{field}: "), rule)
        for field, rule in get_constraint_violations().items()
    ]
    rejected_df = filter_country_lines(lines_df).filter(~_is_loadable())
    return rejected_df.select(
        "line_id", concat_ws("; ", *reasons).alias("reason"), *FEED_FIELDS
    )


def country_table(warehouse: Warehouse) -> Table:
    """Return the operational country table. ``line_id`` is the row's source feed line, if any."""
    return operational_table(warehouse, "global_epidemiology")


def country_quarantine(warehouse: Warehouse) -> Table:
    """Return the quarantine table of lines rejected by the latest load."""
    columns = {**LINE_ORDER, **dict.fromkeys(["reason", *FEED_FIELDS], "string")}
    return warehouse.table("quarantine.country_lines", to_ddl(columns))


def land_country_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the lines to the raw layer as CSV files and read them back."""
    raw_df = repartition_for_parsing(
        lines_df.select("line_id", *FEED_FIELDS), "line_id"
    )
    path = warehouse.files("raw.country_feed").commit(partial(write_csv, raw_df))
    landed_df = read_csv(lines_df.sparkSession, path, raw_df.columns)
    return landed_df.withColumn("line_id", col("line_id").cast("bigint"))


def load_country_lines(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the country and quarantine tables, and return the stored country rows.

    The line number serves as the row id: it is unique, and higher for later versions of a report.
    """

    def write_valid_lines() -> DataFrame:
        valid_df = parse_valid_lines(land_country_lines(lines_df, warehouse))
        technical_cols = {"id": col("line_id"), "created_at": localtimestamp()}
        return country_table(warehouse).replace(valid_df.withColumns(technical_cols))

    write_quarantine = partial(
        country_quarantine(warehouse).replace, get_rejected_lines(lines_df)
    )
    stored_df, _ = run_in_parallel(warehouse.spark, write_valid_lines, write_quarantine)
    return stored_df


def load_global_feed(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully reload the country table from the CSV feed, quarantining invalid lines."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_df = load_country_lines(
        read_source(spark, source_dir, "global_feed"), warehouse
    )
    log_extent(log, "Country table", stored_df, "location")
    return stored_df.select(*LOADED_COLUMNS)
