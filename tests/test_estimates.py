"""Test that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import pytest

from epipanel.analysis.incidence import QUANTILES, approx_incidence_quantiles
from epipanel.analysis.reporting import approx_reporting_coverage
from epipanel.analysis.vulnerability import approx_vulnerability_index
from tests.support import run_reference_sql, make_country_report, values


def test_distinct_counts(spark, any_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("stg_global_epidemiology", any_dir):
        for group_key in product(
            [row["continent"], None], [f"{row['report_date']:%Y-%m}", None]
        ):
            groups[group_key].append((row["country_name"], row["report_date"]))

    actual = approx_reporting_coverage(spark, any_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        country_days = groups.pop((row.continent, row.month))
        exact_counts = (
            len({country for country, _ in country_days}),
            len(set(country_days)),
        )
        assert row.reports == len(country_days)
        assert (row.countries, row.country_days) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_quantiles(spark, any_dir):
    groups = defaultdict(list)
    for row in run_reference_sql("stg_global_epidemiology", any_dir):
        if (rate := row["new_cases_per_million"]) is not None:
            groups[row["continent"], f"{row['report_date']:%Y-%m}"].append(rate)

    actual = approx_incidence_quantiles(spark, any_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        rates = sorted(groups.pop((row.continent, row.month)))
        assert row.reports == len(rates)
        assert row.p50 <= row.p90 <= row.p99
        for name, probability in QUANTILES.items():
            min_rank = max(math.floor((probability - 0.005) * len(rates)), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * len(rates)) + 1, len(rates)
            )
            assert rates[min_rank - 1] <= row[name] <= rates[max_rank - 1]


def test_duplicates_do_not_inflate_distinct_counts(spark, sources):
    coverage_df = approx_reporting_coverage(
        spark, sources(global_epidemiology=[make_country_report("", 0)] * 50)
    )
    assert (
        values(coverage_df, "reports", "countries", "country_days") == [(50, 1, 1)] * 4
    )
