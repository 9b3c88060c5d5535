"""Test that large JSON arrays are split between objects, regardless of file block boundaries."""

from __future__ import annotations

import json
import random

from epipanel.cli import main
from epipanel.ingest.state_feed import load_state_feed, state_quarantine
from epipanel.sources.json_arrays import split_json_arrays
from tests.support import setting, values


def test_split_ignores_braces_in_strings_and_nested_objects(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["}", "{", "},{", '"', "\\", '"},{"', "é", "]", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(100)]
    objects = [
        {text: text, "nested": [{}, {"a": {"b": text}}]} if text else {}
        for text in texts
    ]
    (tmp_path / "a.json").write_text(json.dumps(objects, separators=(",", ":")))
    (tmp_path / "b.json").write_text(
        json.dumps(objects, indent=1, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "c.json").write_text("[]")
    (tmp_path / "d.json").write_text("")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700):
        chunks = sorted(split_json_arrays(spark, str(tmp_path), 7).collect())
    expected = [objects[start : start + 7] for start in range(0, 100, 7)]
    assert [json.loads(chunk.text) for chunk in chunks] == [*expected, *expected, []]


def test_only_last_response_of_truncated_file_is_quarantined(
    spark, tmp_path, warehouse
):
    # Synthetic download, intentionally truncated.
    records = [{"state": "NY", "date": 20210101 + n, "death": n} for n in range(8)]
    (tmp_path / "states.json").write_text(json.dumps(records)[:-1])
    (tmp_path / "countries.csv").write_text(
        "country,continent,date\nAland,Asia,2021-01-04"
    )
    options = [
        "--state-json",
        str(tmp_path / "states.json"),
        "--records-per-response",
        "3",
    ]
    options += ["--country-csv", str(tmp_path / "countries.csv")]
    assert main(["import", *options, "--sources", str(tmp_path)]) == 0
    loaded_df = load_state_feed(spark, str(tmp_path), warehouse)
    actual = values(loaded_df, "response_id", "position", by="death")
    assert actual == {n: (n // 3 + 1, n % 3) for n in range(6)}
    quarantined_df = state_quarantine(warehouse).read()
    assert values(quarantined_df, "response_id", "reason") == [(3, "unreadable_body")]
