"""Synthetic edge-case source tables with ties, nulls, duplicates and malformed text.

Values are drawn from small pools, so that rank ties, rounding ties and tier boundaries are common.
The data is skewed: a single country and date account for a third of the reports.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta

from epipanel.sources.schemas import COUNTRY_COLUMNS, COUNTRY_MEASURES, STATE_MEASURES

COUNTRY_NAMES = [
    "Orvandia",
    "orvandia",
    "Orvandia ",
    "",
    'O\'Hara, "Upper"',
    "Новая",
    "😀land",
    "ﬁord",
]
COUNTRY_NAMES += [f"Land {index}" for index in range(23)]
CONTINENTS = ["Africa", "Asia", "Europe", "Oceania", "Asia ", "europe", "", None]
STATES = ["NY", "ny", "Ny", "CA", "TX", "DC", "OH", "PR", "A1234", " WA", ""]

_NUMERIC_STRINGS = [
    "12",
    "12.0",
    "0",
    "-3",
    "-0.0",
    " 37 ",
    "+18",
    "2.1e1",
    "12.5",
    ".5",
    "5.",
    "1E3",
]
_NUMERIC_STRINGS += [
    "7e30",
    "1e999",
    "",
    " ",
    "NA",
    "NaN",
    "inf",
    "1,204",
    "1d",
    "0x1F",
]
_NUMERIC_STRINGS += ["\t4", "4\n", None]
_BAD_DATES = [
    "",
    None,
    "2021-02-30",
    "2021-1-5",
    "20210105",
    " 2021-01-05",
    "2021-01-05T00",
    "x",
]


def _generate_country_reports(rng: random.Random) -> list[dict]:
    rows = []
    for name in COUNTRY_NAMES:
        start = rng.choice([date(2019, 12, 20), date(2020, 12, 1), date(2022, 5, 20)])
        attributes = {
            "continent": rng.choice(
                CONTINENTS[:3] if name == "Orvandia" else CONTINENTS
            ),
            "population": rng.choice([None, 0, -5, 20_000, 20_000, 160_000, 2_000_000]),
            "gdp_per_capita": rng.choice(
                [None, 0.0, 3999.99, 4000.0, 13000.0, 40000.0]
            ),
            "median_age": rng.choice([None, 20.0, 20.0, 31.5, 44.25]),
        }
        case_multiplier = rng.choice([0, 1, 1, 4, 20])
        rollout_day = rng.choice([-60, 10, 30, 500])
        for day_offset in range(rng.choice([1, 15, 90, 140, 200])):
            if rng.random() < 0.02:
                attributes = {**attributes, "continent": rng.choice(CONTINENTS)}
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                coverage = max(day_offset - rollout_day, 0) * 1.25
                measures = _generate_measures(
                    rng,
                    case_multiplier * (day_offset % 45) ** rng.choice([1, 1, 2]),
                    coverage,
                )
                report_date = start + timedelta(day_offset)
                rows.append(
                    {"location": name, "date": report_date, **attributes, **measures}
                )
    hot_key = {"location": "Orvandia", "continent": "Asia", "date": date(2021, 1, 10)}
    rows += [
        {**hot_key, **_generate_measures(rng, 9, 55.0)} for _ in range(len(rows) // 2)
    ]
    for report_date in (date(2026, 12, 28), date(2026, 12, 31), date(2031, 1, 1)):
        rows.append(
            {
                "location": "Futura",
                "continent": "Asia",
                "date": report_date,
                "new_cases": 8,
            }
        )
    rng.shuffle(rows)
    return _add_ingestion_metadata(rng, rows)


def _generate_measures(rng: random.Random, cases: int, coverage: float) -> dict:
    measures = {
        "new_cases": rng.choice([cases] * 8 + [0, -cases]),
        "new_deaths": rng.choice([0, 1, 2, -1]),
        "total_cases": rng.choice([0, -8, 64 * cases, 3200 * cases]),
        "total_deaths": rng.choice([0, 1, 3, cases]),
        "new_cases_per_million": rng.choice(
            [0.0, -0.0, 0.005, -1.125, 2.675, cases / 8]
        ),
        "new_deaths_per_million": rng.choice([0.0, 0.0, -0.5, 1.25, cases / 64]),
        "total_vaccinations": rng.randrange(50),
        "people_vaccinated_per_hundred": coverage,
    }
    return {
        name: None if rng.random() < 0.1 else value for name, value in measures.items()
    }


def _add_ingestion_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    delays = [-1, 0, 1, 1, 1, 7, 8, 15, 21, 45]
    return [
        {
            **row,
            "id": 7 * index - 500,
            "created_at": datetime.combine(
                row["date"] + timedelta(rng.choice(delays)), time()
            ),
        }
        for index, row in enumerate(rows)
    ]


def _generate_state_reports(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(600):
        measures = {
            name: rng.choice([None, -2, 0, 1, 2, 3, 6]) for name in STATE_MEASURES
        }
        report_date = date(2019, 12, 28) + timedelta(
            rng.choice([20, *rng.sample(range(70), 2)])
        )
        rate = rng.choice([None, 0.00005, 0.25])
        rows.append(
            {
                "state": rng.choice(STATES),
                "date": report_date,
                **measures,
                "positive_rate": rate,
            }
        )
    rows.append({"state": "VT", "date": date(2020, 3, 1), "hospitalized_currently": -4})
    return _add_ingestion_metadata(
        rng, [*rows, {"state": "GU", "date": date(2020, 3, 1)}]
    )


def _generate_changes(rng: random.Random, reports: list[dict]) -> list[dict]:
    ids = [row["id"] for row in reports[:40]] + [10**12, 10**12 + 1]
    changes = [
        {
            "change_id": 3 * index - 30,
            "op": rng.choice("IUUUDDd"),
            "row_id": rng.choice([ids[0], *rng.sample(ids, 2)]),
            "changed_at": datetime(2023, 2, 15)
            + timedelta(microseconds=rng.choice([-9, 0, 1])),
            "new_row": rng.choice([None, *rng.sample(reports, 5)]),
        }
        for index in range(200)
    ]
    changes += rng.sample(changes, 30)
    rng.shuffle(changes)
    return changes


def _generate_feed_lines(rng: random.Random, reports: list[dict]) -> list[dict]:
    def maybe_corrupt(value: object, replacements: list) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(replacements)
        return None if value is None else str(value)

    future_reports = [
        {**row, "date": row["date"] + timedelta(4500)} for row in reports[:40]
    ]
    return [
        {
            "line_id": 5 * index - 20,
            "country": maybe_corrupt(
                row["location"], [None, "", "😀" * 100, "é" * 101, "New\r\nland"]
            ),
            "continent": maybe_corrupt(
                row["continent"], [None, "", " ", "c" * 50, "c" * 51]
            ),
            "date": maybe_corrupt(row["date"], _BAD_DATES),
            **{
                name: maybe_corrupt(row.get(name), _NUMERIC_STRINGS)
                for name in COUNTRY_MEASURES
            },
        }
        for index, row in enumerate(
            rng.sample(reports, len(reports) * 3 // 4) + future_reports
        )
    ]


def _files(rng: random.Random) -> list[dict]:
    names = [*COUNTRY_COLUMNS, "country", "Country", "DATE", " date"]
    names += ['"a,b"', "x.y`z", "", "file_id"]
    fields = ["", '""', "7", " 7 ", "Asia", '"Korea, ""South"""', "a\\b", "#1", "é\rè"]
    contents = [None, "", "\ufeff", "\n\r\n", "location", ",,\n1,2,3"]
    for _ in range(25):
        header = rng.choices(names, k=rng.randrange(1, 25))
        records = [
            rng.choices(fields, k=rng.randrange(28)) for _ in range(rng.randrange(8))
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            ",".join(line) for line in [header, *records]
        )
        prefix = rng.choice(["", "\ufeff", "\n", "\ufeff\r\n"])
        suffix = rng.choice(["", "\n"])
        contents.append(prefix + text + suffix)
    return [{"content": content} for content in [*contents, contents[-1]]]


def _generate_responses(rng: random.Random) -> list[dict]:
    measure_values = [
        5,
        12.0,
        -7,
        0.25,
        1e30,
        "18",
        " 2e1 ",
        "N/A",
        "",
        True,
        None,
        [1],
        {"death": 1},
    ]
    bad_dates = [20210230, "2021-03-01", 20210301.0, None]
    measures = ["positive", "Positive", "death", "inIcuCurrently", "positiveRate"]
    choices = {
        "state": [*STATES, "TOOLONG", None, 12],
        "date": [20210301, 20210302, "20210303", 20210304, *bad_dates],
        "note": ["two\nlines", {"state": "XX"}],
        **dict.fromkeys(measures, measure_values),
    }
    bodies = [
        None,
        "",
        "[]",
        "[{}]",
        "<html>",
        '{"error": true}',
        '[{"state": "NY"}, 3]',
        "[null]",
    ]
    for _ in range(30):
        records = [
            {
                name: rng.choice(pool)
                for name, pool in choices.items()
                if rng.random() < 0.9
            }
            for _ in range(rng.randrange(12))
        ]
        body = json.dumps(records, indent=rng.choice([None, 2]))
        bodies.append(rng.choice([body] * 6 + [body[:-1], body + " x"]))
    rng.shuffle(bodies)
    return [
        {"response_id": 2**62 - 9 * index, "body": body}
        for index, body in enumerate(bodies)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)
    reports = _generate_country_reports(rng)
    return {
        "global_epidemiology": reports,
        "us_state_tracking": _generate_state_reports(rng),
        "global_changes": _generate_changes(rng, reports),
        "global_feed": _generate_feed_lines(rng, reports),
        "global_files": _files(rng),
        "state_feed": _generate_responses(rng),
        "state_population": [
            {
                "state": rng.choice([*STATES, None]),
                "population": rng.choice([None, -1, 0, 7, 900]),
            }
            for _ in range(12)
        ],
    }
