"""Model definitions with their inputs and data tests, listed in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from epipanel.models import (
    daily,
    dimensions,
    outcomes,
    panel,
    scores,
    staging,
    states,
    waves,
)
from epipanel.quality.checks import (
    Check,
    accepted_values,
    non_negative,
    not_null,
    primary_key,
    relationships,
)

# Staging and intermediate models are views and marts are tables. A shared model is computed once,
# reused by its downstream marts, and not published.
STAGING = "staging"
INTERMEDIATE = "intermediate"
SHARED = "shared"
MARTS = "marts"


@dataclass(frozen=True)
class Model:
    """A model definition. ``build`` takes one DataFrame per input, or the session if there are none.

    If ``untested_windows`` is set, ``build`` also accepts ``split``, which test-only runs disable.
    """

    name: str
    layer: str
    build: Callable[..., DataFrame]
    inputs: Sequence[str]
    checks: Sequence[Check] = ()
    untested_windows: bool = False


_COUNTRY_FOREIGN_KEY_CHECK = relationships("country_sk", "dim_country", "country_sk")
_COUNTRY_DAY_NOT_NULL_CHECKS = [not_null("country_name"), not_null("report_date")]
_STATE_DAY_NOT_NULL_CHECKS = [not_null("state_code"), not_null("report_date")]
_PANEL = Model(
    "country_panel",
    SHARED,
    panel.country_panel,
    ["stg_global_epidemiology"],
    untested_windows=True,
)

MODELS = (
    Model(
        "stg_global_epidemiology",
        STAGING,
        staging.stage_country_reports,
        ["global_epidemiology"],
        [
            *_COUNTRY_DAY_NOT_NULL_CHECKS,
            not_null("continent"),
            accepted_values("continent", staging.CONTINENTS),
            non_negative("new_cases"),
            non_negative("new_deaths"),
        ],
    ),
    Model(
        "stg_us_state_tracking",
        STAGING,
        staging.stage_state_reports,
        ["us_state_tracking"],
        _STATE_DAY_NOT_NULL_CHECKS,
    ),
    Model(
        "stg_country_summary",
        STAGING,
        staging.stage_country_summary,
        ["country_summary"],
        primary_key("country_name"),
    ),
    _PANEL,
    Model(
        "int_country_daily",
        INTERMEDIATE,
        panel.panel_reports,
        ["country_panel"],
        _COUNTRY_DAY_NOT_NULL_CHECKS,
    ),
    Model(
        "int_us_state_daily",
        INTERMEDIATE,
        daily.enrich_state_reports,
        ["stg_us_state_tracking"],
        _STATE_DAY_NOT_NULL_CHECKS,
        untested_windows=True,
    ),
    Model("wave_milestones", SHARED, waves.pick_milestones, ["country_panel"]),
    Model(
        "dim_country",
        MARTS,
        dimensions.country_dimension,
        ["stg_global_epidemiology"],
        [
            *primary_key("country_sk"),
            *primary_key("country_name"),
            not_null("continent"),
            accepted_values("income_bucket", dimensions.INCOME_BUCKETS.labels),
        ],
    ),
    Model("dim_date", MARTS, dimensions.date_dimension, [], primary_key("date_day")),
    Model(
        "fct_country_daily",
        MARTS,
        daily.country_daily_fact,
        ["int_country_daily"],
        [not_null("country_sk"), not_null("report_date"), _COUNTRY_FOREIGN_KEY_CHECK],
    ),
    Model(
        "fct_map_spread",
        MARTS,
        daily.map_columns,
        ["country_panel"],
        [*_COUNTRY_DAY_NOT_NULL_CHECKS, not_null("continent")],
    ),
    Model(
        "fct_wave_peaks",
        MARTS,
        waves.wave_peaks,
        ["wave_milestones"],
        [*primary_key("country_sk"), _COUNTRY_FOREIGN_KEY_CHECK],
    ),
    Model(
        "fct_continent_summary",
        MARTS,
        outcomes.continent_summary,
        ["dim_country"],
        primary_key("continent"),
    ),
    Model(
        "fct_gdp_outcomes",
        MARTS,
        outcomes.gdp_outcomes,
        ["dim_country"],
        primary_key("income_bucket"),
    ),
    Model(
        "fct_vaccination_impact",
        MARTS,
        panel.panel_impact,
        ["country_panel"],
        [*primary_key("country_sk"), _COUNTRY_FOREIGN_KEY_CHECK],
    ),
    Model(
        "fct_us_state_severity",
        MARTS,
        states.state_severity,
        ["int_us_state_daily"],
        primary_key("state_code"),
    ),
    Model(
        "fct_us_regional_summary",
        MARTS,
        states.regional_summary,
        ["fct_us_state_severity"],
    ),
    Model(
        "fct_country_vulnerability_index",
        MARTS,
        scores.vulnerability_index,
        ["dim_country"],
        [
            *primary_key("country_name"),
            accepted_values("vulnerability_tier", scores.VULNERABILITY_TIERS.labels),
        ],
    ),
    Model(
        "fct_wave_response_speed",
        MARTS,
        waves.wave_response_speed,
        ["wave_milestones", "dim_country"],
        primary_key("country_name"),
    ),
    Model(
        "fct_early_warning_signals",
        MARTS,
        waves.early_warning_signals,
        ["wave_milestones", "dim_country"],
        [
            *primary_key("country_name"),
            accepted_values("initial_spread_tier", waves.SPREAD_TIERS.labels),
        ],
    ),
    Model(
        "fct_pandemic_scorecard",
        MARTS,
        scores.pandemic_scorecard,
        [
            "dim_country",
            "fct_country_vulnerability_index",
            "fct_wave_response_speed",
            "fct_early_warning_signals",
            "fct_vaccination_impact",
        ],
    ),
    Model(
        "fct_vulnerability_validation",
        MARTS,
        scores.vulnerability_validation,
        ["fct_country_vulnerability_index"],
    ),
)

VIEW_MODELS = tuple(model for model in MODELS if model.layer in (STAGING, INTERMEDIATE))
VIEW_STEPS = tuple(model for model in MODELS if model in (*VIEW_MODELS, _PANEL))
MART_MODELS = tuple(model for model in MODELS if model.layer == MARTS)
