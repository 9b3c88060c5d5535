"""Regress death rates on vaccination coverage with country and month fixed effects.

With one fixed effect per country, the design matrix is too wide to fit directly. Demeaning within
each country removes those effects exactly (Frisch-Waugh-Lovell theorem). The reduced matrix has
one column per month plus x and y, and its Gram matrix is accumulated over countries in a single
pass. The size of the Gram matrix depends only on the number of months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, posexplode, struct, year

from epipanel.analysis.correlations import select_vaccination_death_pairs
from epipanel.models.staging import read_country_days
from epipanel.operators.frames import local_frame
from epipanel.scratch import materialize

# Relative tolerance below which a sum of squares is treated as rounding error.
_ZERO_TOLERANCE = 1e-12

_FIT_SCHEMA = (
    "observations bigint, countries bigint, months bigint, slope double, rmse double"
)


def build_monthly_panel(days: DataFrame) -> DataFrame:
    """Compute mean vaccination coverage ``x`` and mean death rate ``y`` per country and month."""
    month = (12 * year("report_date") + F.month("report_date")).alias("month")
    by_month = select_vaccination_death_pairs(days).groupBy("country_name", month)
    return by_month.agg(avg("x").alias("x"), avg("y").alias("y"))


def _compute_gram_matrix(series: DataFrame, months: list[int]) -> np.ndarray:
    """Compute the Gram matrix of the month indicators, x and y, each demeaned by country."""
    shape = (len(months) + 2,) * 2

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros(shape)
        for batch in batches:
            country_series = batch.column("series")
            lengths = country_series.value_lengths().to_numpy()
            month, x, y = (
                field.to_numpy() for field in country_series.flatten().flatten()
            )
            country_index = np.repeat(np.arange(len(lengths)), lengths)
            month_index = np.searchsorted(months, month)
            demeaned = np.stack(
                [
                    v - (np.bincount(country_index, v) / lengths)[country_index]
                    for v in (x, y)
                ]
            )
            indicators = np.zeros((len(lengths), len(months)))
            indicators[country_index, month_index] = 1
            cross_block = np.stack(
                [np.bincount(month_index, v, len(months)) for v in demeaned]
            )
            month_block = (
                np.diag(indicators.sum(axis=0)) - (indicators.T / lengths) @ indicators
            )
            partial_gram += np.block(
                [[month_block, cross_block.T], [cross_block, demeaned @ demeaned.T]]
            )
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    partial_sums = series.mapInArrow(accumulate_partition, "cell bigint, value double")
    gram = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        gram.flat[cell] = value
    return gram


def _solve(gram: np.ndarray, x_sum_squares: float) -> tuple[float | None, float]:
    """Return the slope (``None`` if not identifiable) and the residual sum of squares."""
    month_block = gram[:-2, :-2]
    cross_block = gram[:-2, -2:]
    xy_block = gram[-2:, -2:]
    month_effects = np.linalg.lstsq(month_block, cross_block, rcond=_ZERO_TOLERANCE)[0]
    (xx, xy), (_, yy) = xy_block - cross_block.T @ month_effects
    is_identifiable = xx > _ZERO_TOLERANCE * (
        xy_block[0, 0] + _ZERO_TOLERANCE * x_sum_squares
    )
    slope = float(xy / xx) if is_identifiable else None
    rss = float(yy - (slope or 0) * xy)
    return slope, rss if rss > _ZERO_TOLERANCE * xy_block[1, 1] else 0.0


def fit_two_way_fixed_effects(panel: DataFrame) -> DataFrame:
    """Return one row with the panel dimensions and the exact least-squares slope and RMSE."""
    spark = panel.sparkSession
    # Each country's list is bounded at one entry per month.
    series_agg = collect_list(struct("month", "x", "y")).alias("series")
    series = materialize(
        panel.groupBy("country_name").agg(series_agg).select("series"), "panel"
    )
    panel_stats = series.select(posexplode("series")).selectExpr(
        "count(*)",
        "count_if(pos = 0)",
        "sum(col.x * col.x)",
        "sort_array(collect_set(col.month))",
    )
    num_observations, num_countries, x_sum_squares, months = panel_stats.collect()[0]
    if not num_observations:
        return local_frame(spark, [(0, 0, 0, None, None)], _FIT_SCHEMA)

    slope, rss = _solve(_compute_gram_matrix(series, months), x_sum_squares)
    rmse = (rss / num_observations) ** 0.5
    return local_frame(
        spark,
        [(num_observations, num_countries, len(months), slope, rmse)],
        _FIT_SCHEMA,
    )


def vaccination_panel_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress death rates on vaccination coverage, controlling for country and month effects."""
    return fit_two_way_fixed_effects(
        build_monthly_panel(read_country_days(spark, source_dir))
    )
