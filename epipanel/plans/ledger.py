"""Reconcile feed loads: record whether each item was loaded, dropped or quarantined, and why.

The ledger is derived from the downloads rather than from the load's output, so comparing the two
shows whether rows were lost or duplicated during the load.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from epipanel.functions.labels import surrogate_key
from epipanel.ingest.country_feed import (
    get_constraint_violations,
    country_quarantine,
    country_table,
)
from epipanel.ingest.state_feed import (
    read_landed_records,
    state_quarantine,
    state_table,
)
from epipanel.plans.refresh import LEDGER, load_stage
from epipanel.scratch import materialize
from epipanel.sources.tables import read_source
from epipanel.sources.warehouse import Warehouse

_KEY = ("feed", "fetch_date", "unit", "outcome", "reason")
_LINE_REASONS = {
    "country": "bad_entity",
    "continent": "bad_continent",
    "date": "bad_date",
}
_RECORD_REASONS = {"unreadable_body": "unreadable", "bad_state": "bad_entity"}
_DESTINATIONS = {
    ("global_feed", "loaded"): country_table,
    ("global_feed", "quarantined"): country_quarantine,
    ("state_feed", "loaded"): state_table,
    ("state_feed", "quarantined"): state_quarantine,
}
_OUTCOME = "if(reason IS NULL, 'loaded', 'quarantined')"


class LedgerMismatch(Exception):
    """Raised when a table's row count does not match the count in the ledger."""


def _ledger_entries(
    df: DataFrame, feed: str, unit_expr: str, outcome_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{feed}'", "date(fetched_at)", unit_expr, outcome_expr, "reason"
    ).toDF(*_KEY)


def line_entries(lines_df: DataFrame) -> DataFrame:
    """Return the ledger key columns for each line of the country feed."""
    violations = get_constraint_violations()
    reasons = (
        when(violations[field].isNotNull(), reason)
        for field, reason in _LINE_REASONS.items()
    )
    classified_df = lines_df.withColumn(
        "reason", when(col("continent") != "", coalesce(*reasons))
    )
    outcome_expr = f"if(continent != '', {_OUTCOME}, 'dropped')"
    return _ledger_entries(classified_df, "global_feed", "'line'", outcome_expr)


def record_entries(records_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the ledger key columns for each state feed record and unreadable response body."""
    classified_df = records_df.replace(_RECORD_REASONS, subset="reason").join(
        responses_df, "response_id"
    )
    unit_expr = "if(position IS NULL, 'body', 'record')"
    return _ledger_entries(classified_df, "state_feed", unit_expr, _OUTCOME)


def check_ledger(ledger_df: DataFrame, warehouse: Warehouse) -> None:
    """Raise :class:`LedgerMismatch` unless target and quarantine row counts match the ledger."""
    totals = ledger_df.groupBy("feed", "outcome").sum("items").collect()
    expected_counts = Counter(
        {(feed, outcome): count for feed, outcome, count in totals}
    )
    for key, get_table in _DESTINATIONS.items():
        if (actual_count := get_table(warehouse).read().count()) != expected_counts[
            key
        ]:
            raise LedgerMismatch(
                f"{' '.join(key)}: {expected_counts[key]} items, but {actual_count} rows."
            )


def reconcile_feed_loads(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load both feeds, then validate and publish a ledger of load outcomes by fetch date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_stage(source_dir, warehouse)
    lines_df = line_entries(read_source(spark, source_dir, "global_feed"))
    records_df = record_entries(
        read_landed_records(warehouse), read_source(spark, source_dir, "state_feed")
    )
    counts_df = (
        lines_df.union(records_df).groupBy(*_KEY).agg(F.count("*").alias("items"))
    )
    ledger_df = materialize(
        counts_df.select(surrogate_key(*_KEY).alias("ledger_sk"), "*"), "ledger"
    )
    check_ledger(ledger_df, warehouse)
    return warehouse.publish(LEDGER, ledger_df)
