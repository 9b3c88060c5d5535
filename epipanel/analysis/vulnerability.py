"""Vulnerability index based on approximate ranks, avoiding a global sort of the countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit, percentile_approx

from epipanel.models.dimensions import read_countries
from epipanel.models.scores import (
    RISK_WEIGHTS,
    VULNERABILITY_TIERS,
    assessable,
    risk_measures,
)
from epipanel.operators.ranges import materialize_bounds
from epipanel.scratch import materialize
from epipanel.session import run_in_parallel

# The CDF error is at most half a quantile step plus 1 / accuracy, or 0.2 percentage points.
# Converting to a percent rank can double that in the worst case of only two countries.
_QUANTILE_STEPS = 500
_SKETCH_ACCURACY = 1_000


def estimate_vulnerability(countries: DataFrame) -> DataFrame:
    """Estimate risk scores from a fixed number of quantiles and add their weighted mean and tier."""
    risks = assessable(countries).withColumns(risk_measures())
    risks = materialize(risks.select("country_name", *RISK_WEIGHTS), "risks")
    midpoints = ", ".join(
        f"{(step + 0.5) / _QUANTILE_STEPS}D" for step in range(_QUANTILE_STEPS)
    )
    sketches = {
        risk: percentile_approx(risk, expr(f"array({midpoints})"), _SKETCH_ACCURACY)
        for risk in RISK_WEIGHTS
    }
    country_count, quantiles = run_in_parallel(
        countries.sparkSession,
        risks.count,
        lambda: materialize_bounds(risks, sketches, _QUANTILE_STEPS),
    )
    points_per_step = 100 / _QUANTILE_STEPS * country_count / max(country_count - 1, 1)
    for risk, bounds in quantiles.items():
        risks = bounds.with_count_below(risks, risk, col(risk))
    scores = {
        risk: least(col(risk) * points_per_step, lit(100.0)) for risk in RISK_WEIGHTS
    }
    weighted_score = (
        sum(col(risk) * weight for risk, weight in RISK_WEIGHTS.items()) / 100
    )
    return (
        risks.withColumns(scores)
        .withColumn("vulnerability_score", weighted_score)
        .withColumn(
            "vulnerability_tier", VULNERABILITY_TIERS.label("vulnerability_score")
        )
    )


def approx_vulnerability_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate vulnerability scores to within 0.5 points when exact ranking is too expensive."""
    return estimate_vulnerability(read_countries(spark, source_dir))
