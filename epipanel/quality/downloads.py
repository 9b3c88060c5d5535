"""Validation checks to run on new downloads before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_remove,
    col,
    concat,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    stack,
    trim,
    when,
)

from epipanel.functions.parsing import parse_double, parse_whole
from epipanel.ingest.country_feed import (
    parse_valid_lines,
    get_constraint_violations,
    filter_country_lines,
)
from epipanel.ingest.extract import HEADER_FALLBACKS, with_header
from epipanel.models.dimensions import FIRST_CALENDAR_DAY, LAST_CALENDAR_DAY
from epipanel.models.staging import read_staged_countries
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.sources.schemas import COUNTRY_COLUMNS, COUNTRY_MEASURES, DAILY_COUNTS
from epipanel.sources.tables import read_source

# Fast path: nearly all values match these patterns. Matches are always valid, so they skip parsing.
_PLAIN_COUNT_PATTERN = r"^[0-9]{1,18}+(?:\.0)?+\z"
_PLAIN_RATE_PATTERN = r"^[0-9]{1,18}+(?:\.[0-9]++)?+\z"


def _violated_measure_rule() -> Column:
    """Return the rule that ``value`` violates for the measure ``column_name``, or null if valid."""
    name, value = col("column_name"), col("value")
    is_count = name.isin(
        [field for field, dtype in COUNTRY_MEASURES.items() if dtype == "bigint"]
    )
    is_plain_number = when(is_count, value.rlike(_PLAIN_COUNT_PATTERN)).otherwise(
        value.rlike(_PLAIN_RATE_PATTERN)
    )
    return (
        when(value.isNull() | is_plain_number | (trim(value) == ""), None)
        .when(parse_double("value").isNull(), "not_a_number")
        .when(is_count & parse_whole("value").isNull(), "not_whole")
        .when(name.isin(*DAILY_COUNTS) & (value.try_cast("double") < 0), "negative")
    )


def rule_violations(lines_df: DataFrame) -> DataFrame:
    """Return one row per field that blocks its line from loading or that the load would modify."""
    constraints = get_constraint_violations()
    field_exprs = [
        (lit(name), col(name), rule, lit(True)) for name, rule in constraints.items()
    ]
    null_rule = lit(None).cast("string")
    field_exprs += [
        (lit(name), col(name), null_rule, lit(False)) for name in COUNTRY_MEASURES
    ]
    stacked = stack(
        lit(len(field_exprs)), *(expr for exprs in field_exprs for expr in exprs)
    )
    fields_df = repartition_for_parsing(
        filter_country_lines(lines_df), "line_id"
    ).select("line_id", stacked.alias("column_name", "value", "rule", "blocks_load"))
    rule = when(col("blocks_load"), col("rule")).otherwise(_violated_measure_rule())
    checked_df = fields_df.select(
        "line_id", "column_name", rule.alias("rule"), "value", "blocks_load"
    )
    return checked_df.filter(isnotnull("rule"))


def orphan_keys(parsed_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return parsed locations missing from ``countries_df`` and dates outside the calendar."""
    is_outside_calendar = ~col("date").between(FIRST_CALENDAR_DAY, LAST_CALENDAR_DAY)
    orphan_candidates = create_map(
        lit("country"),
        col("location"),
        lit("date"),
        when(is_outside_calendar, col("date").cast("string")),
    )
    # Pre-aggregate to one row per value so that a frequent location cannot skew the join.
    key_counts_df = (
        parsed_df.select(
            "line_id", explode(orphan_candidates).alias("relationship", "value")
        )
        .filter(isnotnull("value"))
        .groupBy("relationship", "value")
        .agg(count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )
    parent_keys_df = countries_df.selectExpr(
        "'country' AS relationship", "country_name AS value"
    ).distinct()
    return key_counts_df.join(parent_keys_df, ["relationship", "value"], "left_anti")


def header_drift(files_df: DataFrame) -> DataFrame:
    """Return one row per ``renamed``, ``missing`` or ``extra`` column in each CSV file."""
    header = col("header")
    expected = lit(list(COUNTRY_COLUMNS))
    original_names, fallback_names = [], []
    for name, fallback in HEADER_FALLBACKS.items():
        is_renamed = array_contains(header, fallback) & ~array_contains(header, name)
        original_names.append(when(is_renamed, name))
        fallback_names.append(when(is_renamed, fallback))
    renamed = array_compact(array(*fallback_names))
    findings = create_map(
        lit("renamed"),
        renamed,
        lit("missing"),
        array_except(expected, concat(header, array(*original_names))),
        lit("extra"),
        array_except(array_remove(header, ""), concat(expected, renamed)),
    )
    return (
        with_header(files_df)
        .select("file_id", explode(findings).alias("finding", "names"))
        .select("file_id", explode("names").alias("column_name"), "finding")
    )


def feed_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the fields of the country feed that would be rejected, set to null or clipped."""
    return rule_violations(read_source(spark, source_dir, "global_feed"))


def feed_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the feed's countries and dates that are missing from the dimensions."""
    parsed_df = parse_valid_lines(read_source(spark, source_dir, "global_feed"))
    return orphan_keys(parsed_df, read_staged_countries(spark, source_dir))


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List how the header of each downloaded CSV file deviates from the expected columns."""
    return header_drift(read_source(spark, source_dir, "global_files"))
