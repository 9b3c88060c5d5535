"""Incrementally load a new download into an existing table by append or upsert.

The jobs write to a warehouse copy, which is initialised from the source table on the first run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    localtimestamp,
    shiftright,
    struct,
    unix_date,
    when,
)

from epipanel.ingest.country_feed import (
    LOADED_COLUMNS,
    parse_valid_lines,
    country_quarantine,
    country_table,
    get_rejected_lines,
)
from epipanel.ingest.state_feed import (
    land_and_validate_state_responses,
    state_quarantine,
    state_table,
)
from epipanel.operators.frames import distinct_months
from epipanel.operators.matching import apply_bloom_filter
from epipanel.operators.ranking import with_row_numbers
from epipanel.operators.sizing import repartition_for_parsing
from epipanel.operators.versions import last_rows
from epipanel.scratch import materialize, materialize_if_large
from epipanel.session import run_in_parallel
from epipanel.sources.schemas import COUNTRY_COLUMNS, RECORD_ORDER, STATE_COLUMNS
from epipanel.sources.tables import (
    copy_source,
    read_country_reports,
    read_source,
    read_state_reports,
)
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

REPORT_KEY = ["location", "date"]


def get_rows_after_watermark(
    target_df: DataFrame, loaded: DataFrame, origin: Sequence[str]
) -> DataFrame:
    """Return the loaded rows dated after the watermark, the target's maximum date.

    New ids continue from the target's maximum id, ordered by the ``origin`` columns.
    """
    watermark, max_id = target_df.agg(F.max(unix_date("date")), F.max("id")).collect()[
        0
    ]
    new_df = (
        loaded if watermark is None else loaded.filter(unix_date("date") > watermark)
    )
    technical_cols = {"id": col("id") + (max_id or 0), "created_at": localtimestamp()}
    return with_row_numbers(
        materialize_if_large(new_df, "newer"), "id", origin
    ).withColumns(technical_cols)


def _append_newer(
    table: Table, source: DataFrame, loaded: DataFrame, origin: Sequence[str]
) -> DataFrame:
    if not table.exists():
        copy_source(table, source)
    appended_df = table.upsert(get_rows_after_watermark(table.read(), loaded, origin))
    table.compact_if_due()
    return appended_df


def build_upsert_rows(
    target_df: DataFrame, revisions_df: DataFrame, max_id: int
) -> DataFrame:
    """Convert revisions, one per location and date, to table rows with an upsert ``action``.

    An update keeps the id of the latest matching target row, and also its ``created_at`` if no
    values changed.
    """
    values = struct(*(name for name in COUNTRY_COLUMNS if name not in REPORT_KEY))
    latest_df = last_rows(
        apply_bloom_filter(target_df, revisions_df, REPORT_KEY), REPORT_KEY, ["id"]
    )
    old_df = latest_df.select(*REPORT_KEY, "id", "created_at", values.alias("old"))
    preserved_created_at = when(values.eqNullSafe(col("old")), col("created_at"))
    return (
        with_row_numbers(revisions_df, "number", ["line_id"])
        .join(old_df, REPORT_KEY, "left")
        .withColumns(
            {
                "id": coalesce("id", col("number") + max_id),
                "created_at": preserved_created_at.otherwise(localtimestamp()),
                "action": when(isnull("old"), "inserted").otherwise("updated"),
            }
        )
    )


def _find_duplicate_candidates(
    df: DataFrame, entity_col: str, date_col: str
) -> DataFrame:
    """Return rows in eight-day buckets where an entity has more rows than distinct dates.

    The result may include additional rows because the Bloom filter allows false positives.
    """
    bucketed_df = df.withColumn("_block", shiftright(unix_date(date_col), 3))
    distinct_date_count = expr(
        f"bit_count(bit_or(shiftleft(1L, unix_date({date_col}) & 7)))"
    )
    buckets_df = bucketed_df.groupBy(entity_col, "_block").agg(
        count("*").eqNullSafe(distinct_date_count).alias("_single")
    )
    return apply_bloom_filter(
        bucketed_df, buckets_df.filter("NOT _single"), [entity_col, "_block"]
    ).drop("_block")


def deduplicate_daily_reports(table: Table) -> None:
    """Keep the latest row per entity and date, writing only the keys that have duplicates."""
    target_df = table.read()
    grouped = _find_duplicate_candidates(target_df, *table.key).groupBy(*table.key)
    key_counts_df = grouped.agg(F.max("id").alias("id"), count("*").alias("rows"))
    latest_ids_df = materialize_if_large(
        key_counts_df.filter("rows > 1").select("id"), "repeated-days"
    )
    table.upsert(
        apply_bloom_filter(target_df, latest_ids_df, ["id"]).join(
            latest_ids_df, "id", "left_semi"
        )
    )


def incremental_append_by_date(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the feed's rows that are dated after the newest stored date, and return them.

    The append is atomic and advances the watermark, so reruns are idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = country_table(warehouse)
    source_df = read_country_reports(spark, source_dir)
    lines_df = read_source(spark, source_dir, "global_feed")
    appended_df, _ = run_in_parallel(
        spark,
        partial(
            _append_newer, table, source_df, parse_valid_lines(lines_df), ["line_id"]
        ),
        partial(country_quarantine(warehouse).replace, get_rejected_lines(lines_df)),
    )
    return appended_df.select(*LOADED_COLUMNS)


def incremental_append_states(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the state records that are dated after the newest stored date, and return them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = state_table(warehouse)
    source_df = read_state_reports(spark, source_dir)
    responses_df = read_source(spark, source_dir, "state_feed")
    valid_df, rejected_df = land_and_validate_state_responses(responses_df, warehouse)
    appended_df, _ = run_in_parallel(
        spark,
        partial(_append_newer, table, source_df, valid_df, list(RECORD_ORDER)),
        partial(state_quarantine(warehouse).replace, rejected_df),
    )
    return appended_df.select(*RECORD_ORDER, *STATE_COLUMNS)


def upsert_feed_revisions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed into the country table by location and date.

    The upsert writes only keys present in the feed and reads only their months to find matches.
    The result contains the latest row for every location and date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = country_table(warehouse)
    lines_df = read_source(spark, source_dir, "global_feed")

    def init_table_if_missing() -> None:
        if not table.exists():
            source_df = read_country_reports(spark, source_dir)
            copy_source(table, last_rows(source_df, REPORT_KEY, ["id"]), gather=True)

    revisions_df = last_rows(
        parse_valid_lines(repartition_for_parsing(lines_df, "line_id")),
        REPORT_KEY,
        ["line_id"],
    )
    revisions_df, *_ = run_in_parallel(
        spark,
        partial(materialize, revisions_df, "revisions"),
        partial(country_quarantine(warehouse).replace, get_rejected_lines(lines_df)),
        init_table_if_missing,
    )
    snapshot_df = table.read()
    target_df = table.read(months=distinct_months(revisions_df, "date"))
    max_id = snapshot_df.agg(F.max("id")).first()[0] or 0
    upserted_df = table.upsert(
        build_upsert_rows(target_df, revisions_df, max_id), notes=["action"]
    )
    table.compact_if_due()
    unmatched_df = last_rows(snapshot_df, REPORT_KEY, ["id"]).join(
        revisions_df, REPORT_KEY, "left_anti"
    )
    unmatched_df = unmatched_df.withColumn("action", lit("kept"))
    return upserted_df.unionByName(unmatched_df).select(*COUNTRY_COLUMNS, "action")
