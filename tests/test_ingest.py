"""Test that loads quarantine invalid input, are safe to rerun, and accept raw provider files.

The feeds and files are synthetic, and some are intentionally corrupted.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from epipanel.ingest.bronze import publish_bronze, read_bronze
from epipanel.ingest.country_feed import (
    country_quarantine,
    country_table,
    load_global_feed,
)
from epipanel.ingest.downloads import import_country_csv, import_state_json
from epipanel.ingest.extract import extract_global_files, extract_state_responses
from epipanel.ingest.state_feed import load_state_feed, state_quarantine, state_table
from epipanel.ingest.summary import rebuild_country_summary, summary_table
from epipanel.operators.frames import local_frame
from epipanel.sources.files import read_csv, read_json_responses, write_csv
from tests.support import (
    make_feed_line,
    make_country_report,
    setting,
    make_state_report,
    values,
)


def make_response(*records: dict) -> dict:
    return {"body": json.dumps(records)}


def test_raw_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = 'a",\\ \t\r\n\0#\x1a\ufeff\u2028\uffff'
    texts = [
        "".join(text)
        for length in (1, 2, 3)
        for text in product(characters, repeat=length)
    ]
    rows = [
        (str(number), text, text)
        for number, text in enumerate([None, "null", "\\N", *texts])
    ]
    input_df = local_frame(spark, rows, "number string, middle string, last string")
    write_csv(input_df, str(tmp_path / "raw"))
    loaded_df = read_csv(spark, str(tmp_path / "raw"), input_df.columns)
    assert Counter(map(tuple, loaded_df.collect())) == Counter(rows)


def test_country_lines_are_parsed_dropped_or_quarantined(
    spark, sources, warehouse, caplog
):
    lines = [make_feed_line(new_cases=text) for text in ("-5.0", "", "12.0", "abc")]
    lines += [
        make_feed_line(country="World", continent=None),
        make_feed_line(country="", date="2021-02-30"),
    ]
    lines += [make_feed_line(continent="c" * 51)]
    with caplog.at_level(logging.INFO, "epipanel"):
        loaded_df = load_global_feed(spark, sources(global_feed=lines), warehouse)
    assert values(loaded_df, "new_cases", by="line_id") == {
        1: 0,
        2: None,
        3: 12,
        4: None,
    }
    assert values(country_quarantine(warehouse).read(), "reason", by="line_id") == {
        6: "country: missing; date: bad_date",
        7: "continent: too_long",
    }
    assert "4 rows, 1 values of location, 2021-01-04 to 2021-01-04" in caplog.text


def test_reload_overwrites_country_table_and_quarantine(spark, sources, warehouse):
    load_global_feed(
        spark,
        sources(global_feed=[make_feed_line(), make_feed_line(date="")]),
        warehouse,
    )
    load_global_feed(
        spark, sources(global_feed=[make_feed_line(country="Bland")]), warehouse
    )
    (row,) = country_table(warehouse).read().collect()
    assert (row.id, row.location) == (1, "Bland")
    assert row.created_at is not None
    assert country_quarantine(warehouse).read().isEmpty()


def test_state_records_are_assigned_ids_or_quarantined(spark, sources, warehouse):
    record = {"state": "ny", "date": 20210131, "inIcuCurrently": "7", "death": True}
    responses = [
        make_response(
            record, {**record, "date": 20210132}, {**record, "state": 12}, record
        ),
        {"body": "<html>"},
        make_response({**record, "date": "20210201"}),
    ]
    for _ in range(2):
        load_state_feed(spark, sources(state_feed=responses), warehouse)
    stored_df = state_table(warehouse).read()
    assert values(stored_df, "response_id", "position", by="id") == {
        1: (1, 0),
        2: (1, 3),
        3: (3, 0),
    }
    measures = values(stored_df, "in_icu_currently", "death", "positive_rate", by="id")
    assert set(measures.values()) == {(7, None, None)}
    assert values(
        state_quarantine(warehouse).read(), "response_id", "position", by="reason"
    ) == {
        "bad_date": (1, 1),
        "bad_state": (1, 2),
        "unreadable_body": (2, None),
    }


def test_columns_are_resolved_from_each_file_header(spark, sources, warehouse):
    contents = [
        "country,extra,continent\nAland,x,Europe\nWorld,x,\n",
        'continent,location,country\r\nAsia,"Bland, ""North""",ignored\r\n',
        "location,CONTINENT\nCland\n",
    ]
    extract_global_files(
        spark, sources(global_files=[{"content": "location\nOld"}]), warehouse
    )
    files = [{"content": content} for content in contents]
    extract_global_files(spark, sources(global_files=files), warehouse)
    path = warehouse.files("raw.country_extract").latest()
    extracted_df = read_csv(spark, path, ["location", "continent"])
    expected = {"Aland": "Europe", 'Bland, "North"': "Asia", "Cland": None}
    assert values(extracted_df, "continent", by="location") == expected


def test_malformed_responses_are_returned_separately(spark, sources, warehouse):
    responses = [make_response({"a": None, "b": {"c": 1}}, {}), {"body": '[{"a": 1}'}]
    field_stats_df = extract_state_responses(
        spark, sources(state_feed=responses), warehouse
    )
    assert sorted(field_stats_df.collect()) == [("a", 1, 0, 2), ("b", 1, 1, 2)]
    path = warehouse.files("raw.state_responses").latest()
    _, malformed_df = read_json_responses(spark, path, "struct<a: int>")
    assert malformed_df.collect() == [(2, '[{"a": 1}')]


def test_summary_has_one_row_per_location_and_continent(spark, sources, warehouse):
    reports = [
        make_country_report("Aland", 0, total_cases=400, total_deaths=1),
        make_country_report("Aland", 0, total_cases=300, total_deaths=3),
        make_country_report(
            "Aland", -500, continent=None, total_cases=0, total_deaths=0
        ),
    ]
    rebuild_country_summary(spark, sources(global_epidemiology=reports), warehouse)
    stored_df = summary_table(warehouse).read()
    actual = values(
        stored_df, "case_fatality_rate_pct", "days_with_data", by="continent"
    )
    assert actual == {"Europe": (0.75, 1), None: (None, 1)}


def test_publish_bronze_is_idempotent_and_drops_metadata_columns(
    spark, sources, warehouse
):
    source_dir = sources(
        global_epidemiology=[make_country_report("Aland", 0)] * 2,
        us_state_tracking=[make_state_report("NY", 0)],
    )
    for _ in range(2):
        publish_bronze(spark, source_dir, warehouse)
    bronze_tables = read_bronze(warehouse)
    shapes = {name: (df.count(), len(df.columns)) for name, df in bronze_tables.items()}
    assert shapes == {
        "global_epidemiology": (2, 14),
        "us_state_tracking": (1, 11),
        "country_summary": (1, 12),
    }


def test_csv_import_preserves_line_order_across_partitions(spark, tmp_path, tiny_tasks):
    (tmp_path / "csv").mkdir()
    for name, numbers in [("a.csv", range(1, 41)), ("b.csv", range(41, 301))]:
        lines = [f"{number},Aland,x,Europe,2021-01-04" for number in numbers]
        text = "\n".join(["new_cases,country,unused,continent,date", *lines])
        (tmp_path / "csv" / name).write_text(text)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        import_country_csv(spark, str(tmp_path / "csv"), str(tmp_path))
    loaded_df = load_global_feed(spark, str(tmp_path))
    actual = values(loaded_df, "new_cases", "location", "median_age", by="line_id")
    assert actual == {number: (number, "Aland", None) for number in range(1, 301)}


def test_imported_json_loads_and_is_never_overwritten(spark, tmp_path):
    download_path = tmp_path / "states.json"
    download_path.write_text(
        json.dumps([{"state": "NY", "date": 20210131, "death": 4}], indent=2)
    )
    import_state_json(spark, str(download_path), str(tmp_path))
    with pytest.raises(AnalysisException):
        import_state_json(spark, str(download_path), str(tmp_path))
    loaded_df = load_state_feed(spark, str(tmp_path))
    assert values(loaded_df, "state", "date", "death") == [("NY", date(2021, 1, 31), 4)]
