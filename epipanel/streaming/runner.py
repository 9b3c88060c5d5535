"""Run a streaming query whose micro-batches update tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, explode, sequence, unix_date

from epipanel.functions.dates import is_in_days, month_start
from epipanel.sources.versioned import Table
from epipanel.sources.warehouse import Warehouse

INTERVAL_SETTING = "spark.epipanel.streamInterval"

# PySpark starts its callback server on first use, which two streams must not do concurrently.
_callback_lock = threading.Lock()


def _claim_table_writer(
    table: Table, stream_name: str, query_id: str, version: int
) -> None:
    """Register the query as the table's writer, raising on a stale or mismatched checkpoint."""
    latest = table.versions.newest()
    if latest and latest.version > version:
        raise RuntimeError(
            f"The checkpoint of stream {stream_name} is older than its tables."
        )
    if latest and latest.version > 0 and latest.writer != query_id:
        raise RuntimeError(
            f"The checkpoint of stream {stream_name} is not the one that wrote {table.versions.path}. "
            "Restore that checkpoint, or start the stream anew in an empty warehouse."
        )
    table.versions.writer = query_id


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[Table],
    compact: bool = True,
) -> None:
    """Call ``process_batch(batch, version)`` for each new micro-batch, and ``compact`` when due.

    ``process_batch`` must read ``tables`` as they were before ``version`` and write them at that
    version. This makes a batch idempotent when Spark replays it after a restart, even if the first
    attempt partially completed. Version 0 is reserved for a table's initial contents.

    The stream stops after processing all available data, unless ``INTERVAL_SETTING`` specifies a
    trigger interval such as ``5 minutes``. It then polls for new files until it is stopped.
    """
    query_id: Future[str] = Future()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        for table in tables:
            _claim_table_writer(table, stream_name, query_id.result(), version)
        try:
            process_batch(batch.persist(), version)
        finally:
            batch.unpersist()
        if compact:
            for table in tables:
                table.compact_if_due()

    interval = warehouse.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _callback_lock:
        writer = stream.writeStream.foreachBatch(handle_batch)
    query = (
        writer.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"checkpoints.{stream_name}"))
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def lowest(batch: DataFrame, column: str) -> Column:
    """Return the batch's minimum of ``column`` as a scalar subquery, for predicate pushdown."""
    return batch.agg(F.min(column)).scalar()


def read_stored_near_dates(
    table: Table, version: int, batch: DataFrame, date_column: str, margin_days: int = 0
) -> DataFrame:
    """Read the rows stored before ``version`` within ``margin_days`` of any date in the batch.

    Only the matching month partitions are read, so one very old report does not trigger a scan of
    every month in between.
    """
    if not table.exists(before=version):
        return table.read(before=version)
    nearby_date = explode(
        sequence(date_sub(date_column, margin_days), date_add(date_column, margin_days))
    ).alias(date_column)
    dates = batch.select(date_column).distinct().select(nearby_date).distinct()
    month_by_day = dict(
        dates.select(
            unix_date(date_column), unix_date(month_start(date_column))
        ).collect()
    )
    return table.read(
        version,
        where=is_in_days(date_column, month_by_day),
        months=set(month_by_day.values()),
    )


def read_stored_rows_for_batch(
    table: Table, version: int, batch: DataFrame, date_column: str
) -> DataFrame:
    """Read rows stored before ``version`` that match the batch's keys, scanning only its dates."""
    keys = batch.select(*table.key).distinct()
    return read_stored_near_dates(table, version, batch, date_column).join(
        keys, table.key, "left_semi"
    )
