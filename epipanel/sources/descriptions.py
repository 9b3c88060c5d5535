"""Table and column descriptions for the data dictionary and the catalog."""

from __future__ import annotations

# The grain of each table: what a single row represents.
GRAINS = {
    "global_epidemiology": "One report of a location and day; the highest id is the latest",
    "us_state_tracking": "One report of a state and day; the highest id is the latest",
    "country_summary": "One location and continent",
    "country_lines": "One line of the country feed that the last load rejected",
    "state_records": "One record or whole body of the state feed that the last load rejected",
    "dim_country": "One country",
    "dim_date": "One calendar day",
    "fct_country_daily": "One trusted report of a country and day",
    "fct_map_spread": "One trusted report of a country and day",
    "fct_wave_peaks": "One country",
    "fct_continent_summary": "One continent",
    "fct_gdp_outcomes": "One income bucket",
    "fct_vaccination_impact": "One country with days both before and after 50% vaccination",
    "fct_us_state_severity": "One state",
    "fct_us_regional_summary": "One region of states",
    "fct_country_vulnerability_index": "One country whose age and income are known",
    "fct_wave_response_speed": "One country that peaked after its spread began",
    "fct_early_warning_signals": "One country that reported on day 14 of its spread",
    "fct_pandemic_scorecard": "One country",
    "fct_vulnerability_validation": "One vulnerability tier",
}

_PEOPLE = "people"
_DAILY = "people a day"
_PERCENT = "percent"
_POINTS = "points from 0 to 100"
_PER_MILLION = "people a day per million"
_INCOME = "dollars per head"

# Column name -> (description, unit). The unit is None for columns that are not measures.
_COLUMN_DESCRIPTIONS = {
    "id": ("Number of the stored report", None),
    "created_at": ("When the report was stored", None),
    "line_id": ("Line of the country feed that the row came from, if any", None),
    "response_id": ("Response of the state feed that the row came from, if any", None),
    "position": ("Place of the record in its response, from 0", None),
    "reason": ("Why the item was rejected", None),
    "raw": ("The rejected JSON text", None),
    "country": ("Name of the country as downloaded", None),
    "location": ("Name of the country, or of an aggregate of countries", None),
    "country_name": ("Name of the country, exactly as reported", None),
    "country_sk": ("Key of the country in dim_country", None),
    "continent": ("Continent as reported; null for an aggregate of countries", None),
    "state": ("Code of the state or reporting area, as reported", None),
    "state_code": ("Code of the state or reporting area, in upper case", None),
    "region": ("Census region, or Other Territories", None),
    "date": ("Day reported on", None),
    "report_date": ("Day reported on", None),
    "first_reported_date": ("First day with a report", None),
    "last_reported_date": ("Last day with a report", None),
    "days_with_data": ("Different days with a report", "days"),
    "date_day": ("The calendar day", None),
    "year": ("Calendar year", None),
    "month": ("Month of the year, from 1", None),
    "day": ("Day of the month, from 1", None),
    "quarter": ("Quarter of the year, from 1", None),
    "year_month": ("Month of the day, as yyyy-MM", None),
    "day_name": ("English name of the weekday", None),
    "is_weekend": ("Whether the day is a Saturday or a Sunday", None),
    "population": ("Inhabitants", _PEOPLE),
    "gdp_per_capita": ("Gross domestic product", _INCOME),
    "median_age": ("Median age of the inhabitants", "years"),
    "income_bucket": ("Income group by gdp_per_capita", None),
    "new_cases": ("Cases reported for the day, never negative", _PEOPLE),
    "new_deaths": ("Deaths reported for the day, never negative", _PEOPLE),
    "total_cases": (
        "Cases so far; for a group, the sum of its members' highest totals",
        _PEOPLE,
    ),
    "total_deaths": (
        "Deaths so far; for a group, the sum of its members' highest totals",
        _PEOPLE,
    ),
    "new_cases_per_million": (
        "Cases of the day; negative on corrections",
        _PER_MILLION,
    ),
    "new_deaths_per_million": (
        "Deaths of the day; negative on corrections",
        _PER_MILLION,
    ),
    "new_cases_7d_avg": ("Mean cases of this report and the six before", _DAILY),
    "new_deaths_7d_avg": ("Mean deaths of this report and the six before", _DAILY),
    "new_cases_7d_avg_per_million": (
        "Mean case rate of the last seven reports",
        _PER_MILLION,
    ),
    "total_vaccinations": ("Doses given so far", "doses"),
    "people_vaccinated_per_hundred": ("Inhabitants with a first dose", _PERCENT),
    "vaccinated_pct": ("Inhabitants with a first dose", _PERCENT),
    "max_vaccination_pct": ("Highest share with a first dose", _PERCENT),
    "peak_vaccinated_pct": ("Highest share with a first dose", _PERCENT),
    "peak_total_cases": ("Highest total of cases", _PEOPLE),
    "peak_total_deaths": ("Highest total of deaths", _PEOPLE),
    "running_cfr_pct": ("Deaths so far over cases so far", _PERCENT),
    "case_fatality_rate_pct": ("Highest total of deaths over that of cases", _PERCENT),
    "positive": ("Positive tests so far", "tests"),
    "negative": ("Negative tests so far", "tests"),
    "total_test_results": ("Test results so far", "tests"),
    "positive_rate": ("Positive tests among those of the last week", "share of 1"),
    "hospitalized_currently": ("Patients in hospital on the day", _PEOPLE),
    "hospitalized_cumulative": ("Admissions to hospital so far", _PEOPLE),
    "in_icu_currently": ("Patients in intensive care on the day", _PEOPLE),
    "on_ventilator_currently": ("Ventilated patients on the day", _PEOPLE),
    "death": ("Deaths so far", _PEOPLE),
    "peak_currently_hospitalized": ("Most patients in hospital at once", _PEOPLE),
    "peak_currently_in_icu": ("Most patients in intensive care at once", _PEOPLE),
    "peak_currently_on_ventilator": ("Most ventilated patients at once", _PEOPLE),
    "peak_cumulative_deaths": ("Highest total of deaths", _PEOPLE),
    "peak_cumulative_positive": ("Highest total of positive tests", "tests"),
    "peak_cumulative_total_tests": ("Highest total of test results", "tests"),
    "peak_positive_test_rate": ("Highest share of positive tests", "share of 1"),
    "num_states": ("States in the region", "states"),
    "total_peak_hospitalized": ("Sum of the states' hospital peaks", _PEOPLE),
    "total_peak_icu": ("Sum of the states' intensive care peaks", _PEOPLE),
    "total_peak_ventilator": ("Sum of the states' ventilator peaks", _PEOPLE),
    "total_positive_cases": (
        "Sum of the states' highest totals of positive tests",
        "tests",
    ),
    "avg_peak_positive_rate": (
        "Mean of the states' highest positive shares",
        "share of 1",
    ),
    "avg_peak_hospitalized_per_state": ("Mean of the states' hospital peaks", _PEOPLE),
    "avg_peak_icu_per_state": ("Mean of the states' intensive care peaks", _PEOPLE),
    "num_countries": ("Countries in the group", "countries"),
    "total_population": ("Inhabitants of the group's countries", _PEOPLE),
    "continent_cfr_pct": ("The continent's deaths over its cases", _PERCENT),
    "income_bucket_cfr_pct": ("The bucket's deaths over its cases", _PERCENT),
    "avg_peak_vaccinated_pct": (
        "Mean of the known highest shares with a first dose",
        _PERCENT,
    ),
    "avg_vaccination_pct": (
        "Mean highest share with a first dose, unknown as 0",
        _PERCENT,
    ),
    "avg_gdp_per_capita": ("Mean of the countries' gross domestic products", _INCOME),
    "avg_median_age": ("Mean of the countries' median ages", "years"),
    "avg_cfr_pct": ("Mean of the countries' fatality rates", _PERCENT),
    "min_cfr_pct": ("Lowest of the countries' fatality rates", _PERCENT),
    "max_cfr_pct": ("Highest of the countries' fatality rates", _PERCENT),
    "pre_deaths": ("Deaths before 50% vaccination", _PEOPLE),
    "pre_days": ("Reported days before 50% vaccination", "days"),
    "post_deaths": ("Deaths from 50% vaccination on", _PEOPLE),
    "post_days": ("Reported days from 50% vaccination on", "days"),
    "pre_daily_deaths_per_million": ("Death rate before 50% vaccination", _PER_MILLION),
    "post_daily_deaths_per_million": (
        "Death rate from 50% vaccination on",
        _PER_MILLION,
    ),
    "first_spread_date": ("First day with a mean of more than five cases", None),
    "peak_date": ("First day with the highest mean of cases", None),
    "peak_year_month": ("Month of peak_date, as yyyy-MM", None),
    "peak_new_cases_7d_avg": ("Highest mean of cases", _DAILY),
    "peak_cases_per_million": ("Highest mean of cases", _PER_MILLION),
    "days_first_to_peak": ("Time from the first day of spread to the peak", "days"),
    "response_speed_bucket": ("Tier by days_first_to_peak", None),
    "cases_day_1": ("Mean of cases on the first day of spread", _DAILY),
    "cases_day_14": ("Mean of cases on the fourteenth day of spread", _DAILY),
    "growth_multiplier_14d": ("cases_day_14 over cases_day_1", "factor"),
    "daily_growth_rate_pct": ("Steady daily growth that gives that factor", _PERCENT),
    "initial_spread_tier": ("Tier by growth_multiplier_14d", None),
    "age_risk_score": ("Share of the other countries that are younger", _POINTS),
    "income_risk_score": ("Share of the other countries that are richer", _POINTS),
    "vax_risk_score": (
        "Share of the other countries that are more vaccinated",
        _POINTS,
    ),
    "vulnerability_score": (
        "Weighted mean of the three risk scores; high is bad",
        _POINTS,
    ),
    "vulnerability_tier": ("Tier by vulnerability_score", None),
    "avg_vulnerability_score": ("Mean vulnerability score in the tier", _POINTS),
    "min_vulnerability_score": ("Lowest vulnerability score in the tier", _POINTS),
    "max_vulnerability_score": ("Highest vulnerability score in the tier", _POINTS),
    "mortality_score": ("Rank by fatality rate; high for a low rate", _POINTS),
    "vaccination_score": ("Rank by vaccination; high for a wide reach", _POINTS),
    "capacity_score": ("Rank by income; high for a rich country", _POINTS),
    "response_score": ("Rank by days to the peak; high for few", _POINTS),
    "containment_score": ("Rank by early growth; high for slow growth", _POINTS),
    "pandemic_score": ("Weighted mean of the five scores; high is good", _POINTS),
    "pandemic_tier": ("Tier by pandemic_score", None),
}


def meaning_and_unit(column: str) -> tuple[str, str | None]:
    """Return a column's description and unit. Raise ``KeyError`` if it is undocumented."""
    return _COLUMN_DESCRIPTIONS[column]


def column_comment(column: str) -> str:
    """Format the result of :func:`meaning_and_unit` as a one-line column comment."""
    description, unit = meaning_and_unit(column)
    return f"{description} ({unit})" if unit else description
