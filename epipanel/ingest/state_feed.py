"""Flatten, cast, validate and load records from the state API."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    localtimestamp,
    posexplode,
    schema_of_variant,
    to_json,
    when,
)

from epipanel.functions.parsing import parse_compact_date, parse_measure
from epipanel.ingest.extract import RAW_STATE_RESPONSES, land_state_responses
from epipanel.operators.ranking import with_row_numbers
from epipanel.quality.profiles import log_extent
from epipanel.scratch import materialize
from epipanel.session import run_in_parallel
from epipanel.sources.files import read_json_responses
from epipanel.sources.schemas import RECORD_ORDER, STATE_COLUMNS, STATE_MEASURES, to_ddl
from epipanel.sources.tables import operational_table, read_source
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The width of the operational table's state column.
MAX_CODE_LENGTH = 5


def to_api_name(column: str) -> str:
    """Convert a snake_case column name to the API's camelCase field name."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Read measures as strings so that a type mismatch in one does not affect the others.
# The two required fields are variants because validation depends on their JSON type.
RECORD_FIELDS = {
    "state": "variant",
    "date": "variant",
    **{to_api_name(name): "string" for name in STATE_MEASURES},
}


def _text_if_type(field: str, *json_types: str) -> Column:
    value = col(f"record.{field}")
    return when(schema_of_variant(value).isin(*json_types), value.try_cast("string"))


def parse_state_records(responses: DataFrame) -> DataFrame:
    """Return one typed row per record. Invalid rows get a ``reason`` and their JSON in ``raw``."""
    records = responses.select(
        "response_id", posexplode("records").alias("position", "record")
    )
    flattened = records.select(
        "*",
        _text_if_type("state", "STRING").alias("state"),
        _text_if_type("date", "STRING", "BIGINT").alias("date"),
        *(col(f"record.{to_api_name(name)}").alias(name) for name in STATE_MEASURES),
    )
    measures = {
        name: parse_measure(name, data_type)
        for name, data_type in STATE_MEASURES.items()
    }
    has_valid_state = length("state").between(1, MAX_CODE_LENGTH).eqNullSafe(True)
    reason = when(~has_valid_state, "bad_state").when(isnull("date"), "bad_date")
    return (
        flattened.withColumns({"date": parse_compact_date(col("date")), **measures})
        .withColumn("reason", reason)
        .withColumn("raw", when(isnotnull("reason"), to_json("record")))
        .drop("record")
    )


def state_table(warehouse: Warehouse) -> Table:
    """Return the operational state table, which tracks each row's source response and position."""
    return operational_table(warehouse, "us_state_tracking")


def state_quarantine(warehouse: Warehouse) -> Table:
    """Return the table of the last load's rejected records and malformed bodies (null position)."""
    columns = {**RECORD_ORDER, "reason": "string", "raw": "string"}
    return warehouse.table("quarantine.state_records", to_ddl(columns))


def read_landed_records(warehouse: Warehouse) -> DataFrame:
    """Read the last landed responses via :func:`parse_state_records`, keeping malformed bodies."""
    path = warehouse.files(RAW_STATE_RESPONSES).latest()
    record_schema = f"struct<{to_ddl(RECORD_FIELDS)}>"
    parsed, malformed = read_json_responses(warehouse.spark, path, record_schema)
    rejected_bodies = malformed.selectExpr(
        "response_id", "'unreadable_body' AS reason", "body AS raw"
    )
    return parse_state_records(parsed).unionByName(
        rejected_bodies, allowMissingColumns=True
    )


def land_and_validate_state_responses(
    responses: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Land the responses and return the valid records and the rows to quarantine."""
    land_state_responses(responses, warehouse)
    records = materialize(read_landed_records(warehouse), "state-records")
    return records.filter(isnull("reason")), records.filter(isnotnull("reason"))


def load_state_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the state and quarantine tables, and return the stored state table.

    Row IDs are assigned sequentially, ordered by response and position.
    """
    accepted, rejected = land_and_validate_state_responses(responses, warehouse)

    def write_state_table() -> DataFrame:
        numbered = with_row_numbers(accepted, "id", list(RECORD_ORDER))
        return state_table(warehouse).replace(
            numbered.withColumn("created_at", localtimestamp())
        )

    write_quarantine = partial(state_quarantine(warehouse).replace, rejected)
    stored, _ = run_in_parallel(warehouse.spark, write_state_table, write_quarantine)
    return stored


def load_state_feed(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully reload the state table from the API responses, quarantining invalid records."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored = load_state_responses(
        read_source(spark, source_dir, "state_feed"), warehouse
    )
    log_extent(log, "State table", stored, "state")
    return stored.select(*RECORD_ORDER, *STATE_COLUMNS)
