"""CLI tests, covering the flow from synthetic downloads to querying the marts."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from epipanel.cli import main
from epipanel.jobs import JOBS
from tests.support import day, make_country_report, make_state_report, values


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(JOBS)
    assert all(len(words) > 4 for words in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    documented_jobs = re.findall(
        r"^\| `(\w+)`", readme.partition("## All jobs")[2], re.MULTILINE
    )
    assert documented_jobs == list(JOBS)


def test_import_run_and_query_end_to_end(spark, tmp_path, capsys):
    country_csv = tmp_path / "countries.csv"
    state_json = tmp_path / "states.json"
    header = "country,continent,date,total_cases,total_deaths"
    country_csv.write_text(f"{header}\nAland,Asia,2021-01-04,400,3")
    state_json.write_text(json.dumps([{"state": "NY", "date": 20210131}]))
    source_args = ["--sources", str(tmp_path / "in")]
    warehouse_args = ["--warehouse", str(tmp_path / "out")]

    download_args = ["--country-csv", str(country_csv), "--state-json", str(state_json)]
    assert main(["import", *download_args, *source_args]) == 0
    assert (
        main(["run", "refresh_end_to_end", *source_args, *warehouse_args, "--strict"])
        == 0
    )
    spark.sql("DROP TABLE marts.dim_country")
    capsys.readouterr()
    assert (
        main(
            [
                "sql",
                "SELECT case_fatality_rate_pct FROM marts.dim_country",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "0.75" in capsys.readouterr().out
    assert (
        main(["run", "top_locations_by_deaths", "--sources", str(tmp_path / "out")])
        == 0
    )
    assert "Aland" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_options(spark, sources, tmp_path):
    source_dir = sources(
        global_epidemiology=[
            make_country_report(name, n) for name in "AB" for n in (0, 1)
        ]
    )
    options = [
        "--location",
        "B",
        "--since",
        str(day(1)),
        "--output",
        str(tmp_path / "series"),
    ]
    assert main(["run", "location_wave_series", "--sources", source_dir, *options]) == 0
    assert values(spark.read.parquet(str(tmp_path / "series")), "place", "id") == [
        (1, 4)
    ]


def test_order_by_sorts_displayed_rows(spark, sources, capsys):
    rows = [
        make_state_report(code, 0, death=n)
        for code, n in [("AK", 1), ("NY", 9), ("TX", 5)]
    ]
    command = [
        "run",
        "stg_us_state_tracking",
        "--sources",
        sources(us_state_tracking=rows),
    ]
    assert (
        main(
            [*command, "--order-by", "cumulative_deaths DESC NULLS LAST", "--show", "2"]
        )
        == 0
    )
    assert re.findall("[A-Z]{2}(?= )", capsys.readouterr().out.replace("NULL", "")) == [
        "NY",
        "TX",
    ]


def test_run_supports_boolean_flag_and_csv_output(spark, sources, tmp_path):
    rows = [
        make_state_report("NY", 0, hospitalized_currently=5),
        make_state_report("GU", 0),
    ]
    command = [
        "run",
        "top_states_by_hospitalized",
        "--sources",
        sources(us_state_tracking=rows),
    ]
    output_path = str(tmp_path / "states")
    assert (
        main([*command, "--unknown-first", "--output", output_path, "--format", "csv"])
        == 0
    )
    output_df = spark.read.csv(output_path, header=True)
    assert values(output_df, "state", by="place") == {"1": "GU", "2": "NY"}


def test_strict_run_exits_nonzero_on_failed_data_test(spark, sources):
    source_dir = sources(
        global_epidemiology=[make_country_report("Aland", 0, continent="Atlantis")]
    )
    assert main(["run", "gated_model_build", "--sources", source_dir, "--strict"]) == 1


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--sources", "."])
