"""Select the latest records for each key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from epipanel.operators.skew import reduce_skewed_keys


def last_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the last ``count`` rows by ``order`` for each key.

    If given, ``place`` names an output column for the row number, where 1 is the last row.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so each
    task shuffles at most ``count`` rows per key, regardless of skew.
    """
    desc_window = Window.partitionBy(*key).orderBy(*map(desc, order))
    rank_col = place or "_place"
    latest_df = rows.withColumn(rank_col, row_number().over(desc_window)).filter(
        col(rank_col) <= count
    )
    return latest_df if place else latest_df.drop(rank_col)


def latest_per_day(
    rows: DataFrame, entity_col: str, date_col: str, version_col: str = "id"
) -> DataFrame:
    """Deduplicate to the highest version per entity and day, partitioned by entity.

    Each entity then has at most one row per calendar day, so downstream windows by entity are safe
    from skew and reuse this partitioning.
    """
    deduplicate = partial(last_rows, key=[entity_col, date_col], order=[version_col])
    return deduplicate(
        reduce_skewed_keys(rows, entity_col, deduplicate).repartition(entity_col)
    )
