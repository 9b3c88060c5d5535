"""Cluster countries by wave timing, using k-means on their quarterly cases.

MLlib's k-means initializes from random rows, so its clusters depend on the partitioning. This
implementation initially assigns each country to the half-year of its peak quarter, and later
iterations can only improve on that assignment.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    sqrt,
    when,
    year,
)

from epipanel.functions.numbers import floor_at_zero, zero_if_null
from epipanel.models.staging import FIRST_TRUSTED_DATE, read_country_days
from epipanel.scratch import materialize

log = logging.getLogger(__name__)

QUARTERS = 12
# Stop iterating once at most this fraction of countries would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

# Round centroids to this many decimals so that summation order cannot change an assignment.
_CENTROID_DIGITS = 10
_SHARE_COLUMNS = [f"q{quarter}" for quarter in range(QUARTERS)]

Centroids = dict[int, list[float]]


def build_wave_profiles(days: DataFrame) -> DataFrame:
    """Compute each country's mean daily cases per quarter (``q0``...), normalized to sum to 1."""
    year_offset = year("report_date") - FIRST_TRUSTED_DATE.year
    quarterly_cases = (
        days.withColumn("quarter", 4 * year_offset + F.quarter("report_date") - 1)
        .filter(col("quarter") < QUARTERS)
        .groupBy("country_name", "quarter")
        .agg(avg(floor_at_zero("new_cases")).alias("cases"))
    )
    pivoted = quarterly_cases.groupBy("country_name").agg(
        *(
            zero_if_null(F.max(when(col("quarter") == quarter, col("cases")))).alias(
                name
            )
            for quarter, name in enumerate(_SHARE_COLUMNS)
        )
    )
    with_cases = pivoted.withColumn("total", sum(map(col, _SHARE_COLUMNS))).filter(
        "total > 0"
    )
    return with_cases.selectExpr(
        "country_name", *(f"{name} / total AS {name}" for name in _SHARE_COLUMNS)
    )


def _squared_distance(centroid: list[float]) -> str:
    # Codegen treats an array as data rather than inlining it, so the code is compiled only once.
    centroid_sql = f"from_json('{json.dumps(centroid)}', 'array<double>')"
    differences_sql = f"zip_with(array({', '.join(_SHARE_COLUMNS)}), {centroid_sql}, (own, mean) -> own - mean)"
    return f"aggregate({differences_sql}, 0D, (total, gap) -> total + gap * gap)"


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        f"struct({_squared_distance(centroid)}, {cluster})"
        for cluster, centroid in centroids.items()
    ]
    return expr(f"array_min(array({', '.join(candidates)})).col2")


def _compute_centroids_and_reassignment_rate(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centroids, float]:
    """Return each cluster's centroid and the fraction of countries that changed cluster."""
    assigned = profiles.select(
        assignment.alias("cluster"),
        previous_assignment.alias("former"),
        *_SHARE_COLUMNS,
    )
    means_sql = ", ".join(
        f"round(avg({name}), {_CENTROID_DIGITS})" for name in _SHARE_COLUMNS
    )
    cluster_stats = assigned.groupBy("cluster").agg(
        expr(f"array({means_sql}) AS centre"),
        expr("count(*) AS members"),
        expr("count_if(cluster != former) AS movers"),
    )
    rows = sorted(cluster_stats.collect())
    reassignment_rate = sum(row.movers for row in rows) / max(
        sum(row.members for row in rows), 1
    )
    return {row.cluster: row.centre for row in rows}, reassignment_rate


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Return each materialized profile's ``cluster`` and its ``distance`` from the centroid."""
    shares = array(*_SHARE_COLUMNS)
    assignment = shiftright(array_position(shares, array_max(shares)) - 1, 1).cast(
        "int"
    )
    centroids, _ = _compute_centroids_and_reassignment_rate(
        profiles, assignment, assignment
    )
    # Every reassignment lowers the sum of squared distances, so the loop terminates.
    while centroids:
        new_assignment = _nearest_centroid(centroids)
        new_centroids, reassignment_rate = _compute_centroids_and_reassignment_rate(
            profiles, new_assignment, assignment
        )
        log.info(
            "%.1f%% of the countries are nearer to another cluster",
            100 * reassignment_rate,
        )
        if reassignment_rate <= CONVERGENCE_THRESHOLD:
            break
        assignment, centroids = new_assignment, new_centroids

    squared_distances = [
        when(col("cluster") == cluster, expr(_squared_distance(centroid)))
        for cluster, centroid in centroids.items()
    ]
    distance = sqrt(coalesce(*squared_distances, lit(None)))
    assigned = profiles.withColumn("cluster", assignment)
    return assigned.select("country_name", "cluster", distance.alias("distance"))


def cluster_wave_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group countries into up to six clusters by wave timing."""
    profiles = build_wave_profiles(read_country_days(spark, source_dir))
    return cluster_profiles(materialize(profiles, "profiles"))
