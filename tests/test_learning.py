"""Test fitted models against brute-force reference fits and on held-out data."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest

from epipanel.learning import predictions
from epipanel.learning.clustering import cluster_wave_shapes
from epipanel.learning.panel_effect import (
    fit_two_way_fixed_effects,
    vaccination_panel_effect,
)
from epipanel.operators.frames import local_frame
from tests.support import run_reference_sql, make_country_report, setting, values


def run_reference_sql_as_pandas(name: str, source_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql(name, source_dir))


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def split_of(name: str) -> str:
    return "test" if hashlib.md5(name.encode()).hexdigest()[0] in "0123" else "train"


def assert_rmse_near_least_squares(pdf: pd.DataFrame, *features: pd.Series) -> None:
    design_matrix = np.column_stack([np.ones(len(pdf)), *features])
    train_mask = (pdf.split == "train").to_numpy()
    weights = np.linalg.lstsq(design_matrix[train_mask], pdf.label[train_mask])[0]
    baseline_rmse = rmse((design_matrix @ weights - pdf.label)[~train_mask])
    assert train_mask.sum() >= 100 and (~train_mask).sum() >= 30
    assert np.isfinite(pdf.prediction).all()
    assert rmse((pdf.prediction - pdf.label)[~train_mask]) <= 1.05 * baseline_rmse


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_mortality_is_predicted_for_unseen_countries(spark, large_sample_dir):
    countries_pdf = run_reference_sql_as_pandas("dim_country", large_sample_dir).dropna(
        subset="median_age"
    )
    valid_pdf = countries_pdf.query(
        "gdp_per_capita > 0 and population > 0 and peak_total_deaths > 0"
    )
    scored_pdf = predictions.learn_mortality_from_demographics(
        spark, large_sample_dir
    ).toPandas()
    joined_pdf = scored_pdf.merge(valid_pdf, on="country_name", validate="1:1")
    assert len(joined_pdf) == len(valid_pdf) == len(scored_pdf)
    assert list(joined_pdf.split) == list(map(split_of, joined_pdf.country_name))
    assert np.allclose(
        joined_pdf.label,
        np.log(1e6 * joined_pdf.peak_total_deaths / joined_pdf.population),
    )
    assert_rmse_near_least_squares(
        joined_pdf,
        np.log(joined_pdf.gdp_per_capita),
        joined_pdf.median_age,
        np.log(joined_pdf.population),
    )


def test_deaths_are_predicted_for_later_months(spark, large_sample_dir):
    rate_columns = [
        "cases_per_million",
        "deaths_per_million",
        "next_deaths_per_million",
    ]
    valid_pdf = run_reference_sql_as_pandas(
        "mortality_feature_table", large_sample_dir
    ).dropna(subset=rate_columns)
    scored_pdf = predictions.learn_next_month_deaths(spark, large_sample_dir).toPandas()
    joined_pdf = scored_pdf.merge(
        valid_pdf, on=["country_name", "month"], validate="1:1"
    )
    assert len(joined_pdf) == len(valid_pdf) == len(scored_pdf)
    assert ((joined_pdf.split == "train") == (joined_pdf.month < "2021-10")).all()
    assert np.allclose(joined_pdf.label, np.log1p(joined_pdf.next_deaths_per_million))
    assert_rmse_near_least_squares(
        joined_pdf,
        np.log1p(joined_pdf.cases_per_million),
        np.log1p(joined_pdf.deaths_per_million),
        joined_pdf.vaccinated_pct,
    )


def make_country_profile(name: str, age: float, deaths: int) -> dict:
    common_fields = {"gdp_per_capita": 900, "population": 10**6}
    return make_country_report(
        name, 0, median_age=age, total_deaths=deaths, **common_fields
    )


def test_held_out_labels_do_not_leak_and_saved_model_scores_consistently(
    spark, sources, warehouse
):
    names = [f"Land {number}" for number in range(20)]

    def fit_and_predict(test_deaths: int) -> dict:
        rows = [
            make_country_profile(
                name, age, test_deaths if split_of(name) == "test" else 2**age
            )
            for age, name in enumerate(names)
        ]
        source_dir = sources(global_epidemiology=rows)
        scored_df = predictions.learn_mortality_from_demographics(
            spark, source_dir, warehouse
        )
        return values(scored_df, "prediction", by="country_name")

    assert fit_and_predict(1) == pytest.approx(fit_and_predict(99_999), abs=1e-6)
    held_out_count = sum(split_of(name) == "test" for name in names)
    assert (
        values(warehouse.table("audit.model_errors").read(), "test_rows")
        == [held_out_count] * 2
    )
    schema = "gdp_per_capita double, median_age double, population bigint"
    inference_df = predictions.MORTALITY_MODEL.score(
        local_frame(spark, [(900, 25, 10**6)], schema), warehouse
    )
    assert values(inference_df, "prediction") == pytest.approx(
        [25 * np.log(2)], abs=1e-4
    )


def test_prediction_is_null_without_training_rows(spark, sources):
    held_out_country = next(name for name in "ABCDEFGHIJ" if split_of(name) == "test")
    source_dir = sources(
        global_epidemiology=[make_country_profile(held_out_country, 30, 5)]
    )
    scored_df = predictions.learn_mortality_from_demographics(spark, source_dir)
    assert values(scored_df, "prediction") == [None]


def test_model_fits_with_single_finite_training_row(spark, sources):
    valid_country, inf_country, nan_country, *_ = (
        name for name in "ABCDEFGHIJ" if split_of(name) == "train"
    )
    rows = [
        make_country_profile(valid_country, 30, 5),
        make_country_profile(inf_country, np.inf, 9),
        make_country_profile(nan_country, np.nan, 9),
    ]
    scored_df = predictions.learn_mortality_from_demographics(
        spark, sources(global_epidemiology=rows)
    )
    expected = {
        valid_country: pytest.approx(np.log(5)),
        inf_country: None,
        nan_country: None,
    }
    assert values(scored_df, "prediction", by="country_name") == expected


@pytest.mark.parametrize(
    "learn",
    [
        predictions.learn_mortality_from_demographics,
        predictions.learn_next_month_deaths,
        predictions.learn_severe_peak_warning,
    ],
)
def test_rows_with_edge_case_or_missing_features_are_scored(
    spark, awkward_dir, empty_dir, learn
):
    scores = [row[-1] for row in learn(spark, awkward_dir).collect()]
    assert scores and np.isfinite(np.array(scores, dtype=float)).all()
    assert learn(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_fixed_effects_fit_matches_dummy_variable_regression(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    daily_pdf = run_reference_sql_as_pandas("country_days", source_dir)
    measures = ["vaccinated_pct", "new_deaths_per_million"]
    daily_pdf = daily_pdf.dropna(subset=measures).assign(
        month=daily_pdf.report_date.map("{:%Y-%m}".format)
    )
    panel_pdf = daily_pdf.groupby(["country_name", "month"], as_index=False)[
        measures
    ].mean()
    x, y = (panel_pdf[name] for name in measures)
    design_matrix = np.column_stack(
        [x, pd.get_dummies(panel_pdf.country_name), pd.get_dummies(panel_pdf.month)]
    )
    weights = np.linalg.lstsq(design_matrix, y)[0]
    counts = (
        len(panel_pdf),
        panel_pdf.country_name.nunique(),
        panel_pdf.month.nunique(),
    )
    (fit,) = vaccination_panel_effect(spark, source_dir).collect()
    assert tuple(fit) == pytest.approx(
        (*counts, weights[0], rmse(design_matrix @ weights - y)), rel=1e-8
    )


def test_slope_is_null_when_coverage_is_collinear_with_fixed_effects(spark, empty_dir):
    rng = random.Random(3)
    rows = [
        (str(c), m, 0.1 * c + 0.7 * m, rng.random())
        for c in range(9)
        for m in range(c % 4, 6)
    ]
    panel_df = local_frame(
        spark, rows, "country_name string, month int, x double, y double"
    )
    (fit,) = fit_two_way_fixed_effects(panel_df).collect()
    assert fit.slope is None and fit.rmse > 0
    assert vaccination_panel_effect(spark, empty_dir).collect() == [
        (0, 0, 0, None, None)
    ]


def compute_quarterly_profiles(source_dir: str) -> pd.DataFrame:
    daily_pdf = run_reference_sql_as_pandas("country_days", source_dir)
    daily_pdf["quarter"] = [
        4 * (day.year - 2020) + (day.month - 1) // 3 for day in daily_pdf.report_date
    ]
    daily_pdf["cases"] = daily_pdf.new_cases.fillna(0).clip(lower=0)
    quarterly_pdf = daily_pdf.pivot_table("cases", "country_name", "quarter")
    means_pdf = quarterly_pdf.reindex(columns=range(12)).fillna(0)
    return means_pdf.div(means_pdf.sum(axis=1), axis=0).dropna()


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir"])
def test_countries_are_assigned_to_nearest_centroid(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    profiles_pdf = compute_quarterly_profiles(source_dir)
    clusters_pdf = (
        cluster_wave_shapes(spark, source_dir)
        .toPandas()
        .set_index("country_name")
        .sort_index()
    )
    assert list(clusters_pdf.index) == list(profiles_pdf.index)
    assert set(clusters_pdf.cluster) <= set(range(6))

    def compute_centroid_distances(labels) -> np.ndarray:
        return np.linalg.norm(
            profiles_pdf - profiles_pdf.groupby(labels).transform("mean"), axis=1
        )

    centroids = profiles_pdf.groupby(clusters_pdf.cluster).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert np.allclose(
        clusters_pdf.distance,
        compute_centroid_distances(clusters_pdf.cluster),
        atol=1e-8,
    )
    assert np.mean(clusters_pdf.distance <= min_distances + 1e-6) >= 0.98
    assert (
        rmse(clusters_pdf.distance)
        <= rmse(compute_centroid_distances(profiles_pdf.idxmax(axis=1) // 2)) + 1e-9
    )


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir, empty_dir):
    expected = values(
        cluster_wave_shapes(spark, sample_dir), "cluster", by="country_name"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert (
            values(cluster_wave_shapes(spark, sample_dir), "cluster", by="country_name")
            == expected
        )
    assert cluster_wave_shapes(spark, empty_dir).isEmpty()
