"""Source table schemas, declared as mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

COUNTRY_MEASURES = {
    "new_cases": "bigint",
    "new_deaths": "bigint",
    "total_cases": "bigint",
    "total_deaths": "bigint",
    "new_cases_per_million": "double",
    "new_deaths_per_million": "double",
    "total_vaccinations": "bigint",
    "people_vaccinated_per_hundred": "double",
    "population": "bigint",
    "gdp_per_capita": "double",
    "median_age": "double",
}
COUNTRY_COLUMNS = {
    "location": "string",
    "continent": "string",
    "date": "date",
    **COUNTRY_MEASURES,
}
DAILY_COUNTS = ("new_cases", "new_deaths")

STATE_MEASURES = {
    "positive": "bigint",
    "negative": "bigint",
    "hospitalized_currently": "bigint",
    "hospitalized_cumulative": "bigint",
    "in_icu_currently": "bigint",
    "on_ventilator_currently": "bigint",
    "death": "bigint",
    "total_test_results": "bigint",
    "positive_rate": "double",
}
STATE_COLUMNS = {"state": "string", "date": "date", **STATE_MEASURES}

SUMMARY_COLUMNS = {
    "location": "string",
    "continent": "string",
    "population": "bigint",
    "gdp_per_capita": "double",
    "median_age": "double",
    "peak_total_cases": "bigint",
    "peak_total_deaths": "bigint",
    "case_fatality_rate_pct": "double",
    "max_vaccination_pct": "double",
    "days_with_data": "bigint",
    "first_reported_date": "date",
    "last_reported_date": "date",
}

# Metadata columns that the operational store adds to every row.
TECHNICAL_COLUMNS = ("id", "created_at")

# Columns that identify a record's position in the country feed and the state feed, respectively.
LINE_ORDER = {"line_id": "bigint"}
RECORD_ORDER = {"response_id": "bigint", "position": "int"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


SOURCE_TABLES = {
    "global_epidemiology": {
        "id": "bigint",
        **COUNTRY_COLUMNS,
        "created_at": "timestamp_ntz",
    },
    "us_state_tracking": {
        "id": "bigint",
        **STATE_COLUMNS,
        "created_at": "timestamp_ntz",
    },
    "global_changes": {
        "change_id": "bigint",
        "op": "string",
        "row_id": "bigint",
        "changed_at": "timestamp_ntz",
        "new_row": f"struct<{to_ddl(COUNTRY_COLUMNS)}>",
    },
    "global_feed": {
        "line_id": "bigint",
        "fetched_at": "timestamp_ntz",
        **dict.fromkeys(["country", "continent", "date", *COUNTRY_MEASURES], "string"),
    },
    "global_files": {
        "file_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "content": "string",
    },
    "state_feed": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "state_population": {
        "estimate_id": "bigint",
        "state": "string",
        "population": "bigint",
    },
}
