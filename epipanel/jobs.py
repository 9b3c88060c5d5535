"""Registry of jobs that can be run by name. Each takes a SparkSession and a source directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from epipanel.analysis import (
    comparisons,
    correlations,
    dashboards,
    incidence,
    leaders,
    lookups,
    reporting,
    timing,
    vulnerability,
)
from epipanel.incremental import changes, daily_fact, history, reports
from epipanel.ingest import bronze, country_feed, extract, serving, state_feed, summary
from epipanel.learning import clustering, features, panel_effect, predictions
from epipanel.models import (
    daily,
    dimensions,
    outcomes,
    scores,
    staging,
    states,
    vaccination,
    waves,
)
from epipanel.plans import build, dictionary, ledger, refresh, revisions
from epipanel.quality import audits, consistency, downloads, monitors, profiles
from epipanel.streaming import (
    alerts,
    feed,
    live_summary,
    raw_files,
    replica,
    state_deltas,
    weekly,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "Whole runs": [
        refresh.refresh_end_to_end,
        refresh.ingest_and_validate,
        build.build_all_models,
        build.gated_model_build,
        revisions.propagate_revisions_to_marts,
        ledger.reconcile_feed_loads,
    ],
    "Ingest": [
        extract.extract_global_files,
        extract.extract_state_responses,
        country_feed.load_global_feed,
        state_feed.load_state_feed,
        summary.rebuild_country_summary,
        bronze.publish_bronze,
        serving.serve_operational_tables,
    ],
    "Models": [
        staging.stg_global_epidemiology,
        staging.stg_us_state_tracking,
        staging.stg_country_summary,
        daily.int_country_daily,
        daily.int_us_state_daily,
        dimensions.dim_country,
        daily.fct_country_daily,
        daily.fct_map_spread,
        outcomes.fct_continent_summary,
        outcomes.fct_gdp_outcomes,
        vaccination.fct_vaccination_impact,
        waves.fct_wave_peaks,
        waves.fct_wave_response_speed,
        waves.fct_early_warning_signals,
        states.fct_us_state_severity,
        states.fct_us_regional_summary,
        scores.fct_country_vulnerability_index,
        scores.fct_vulnerability_validation,
        scores.fct_pandemic_scorecard,
    ],
    "Data quality": [
        build.staging_data_tests,
        build.mart_data_tests,
        downloads.feed_rule_violations,
        downloads.feed_orphan_keys,
        downloads.csv_header_drift,
        profiles.null_audit,
        profiles.operational_table_profile,
        dictionary.mart_data_dictionary,
        audits.repeated_day_report,
        audits.cumulative_counter_audit,
        audits.country_summary_crosscheck,
        consistency.location_name_variants,
        consistency.daily_count_reconciliation,
        consistency.report_revisions,
        monitors.source_freshness,
        monitors.load_drift_monitor,
    ],
    "Incremental loads": [
        reports.incremental_append_by_date,
        reports.incremental_append_states,
        reports.upsert_feed_revisions,
        changes.bronze_as_of,
        daily_fact.incremental_country_daily,
        history.country_attribute_history,
    ],
    "Streams": [
        feed.stream_feed_ingest,
        raw_files.stream_files_evolving_schema,
        replica.stream_apply_changes,
        live_summary.stream_country_summary,
        weekly.stream_weekly_continent_totals,
        alerts.stream_escalation_alerts,
        state_deltas.stream_state_daily_deltas,
    ],
    "Reports and dashboards": [
        leaders.top_locations_by_deaths,
        leaders.top_locations_by_fatality,
        leaders.top_locations_by_vaccination,
        leaders.top_states_by_hospitalized,
        leaders.mean_fatality_by_continent,
        lookups.latest_reports_per_location,
        lookups.latest_reports_of_location,
        lookups.location_wave_series,
        dashboards.monthly_map_frames,
        dashboards.wave_peak_heatmap,
        dashboards.vaccination_impact_headline,
        dashboards.dashboard_rollup,
    ],
    "Analyses": [
        incidence.daily_incidence_percent_rank,
        incidence.approx_incidence_quantiles,
        timing.wave_episodes,
        timing.continent_wave_curves,
        timing.continent_wave_lag,
        timing.state_surge_timing,
        correlations.vaccination_mortality_correlation,
        correlations.outcome_correlations,
        correlations.early_signal_outcomes,
        comparisons.fatality_group_differences,
        comparisons.state_hospital_burden,
        comparisons.vaccination_event_study,
        reporting.calendar_filled_daily,
        reporting.reporting_gaps,
        reporting.weekday_reporting_pattern,
        reporting.approx_reporting_coverage,
        vulnerability.approx_vulnerability_index,
    ],
    "Learning": [
        features.mortality_feature_table,
        panel_effect.vaccination_panel_effect,
        clustering.cluster_wave_shapes,
        predictions.learn_mortality_from_demographics,
        predictions.learn_next_month_deaths,
        predictions.learn_severe_peak_warning,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
