"""Small input tables covering ties, duplicates, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted bodies.
"""

import csv
import io
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from riskframe.rules import CATEGORIES
from riskframe.schemas import EVENT_FIELDS, TABLES
from tests.building import NOON, make_arrow_table

HOT_COMPANY = "Velmor Freight"
COMPANY_NAMES = (
    [HOT_COMPANY] * 8
    + [
        "Orla GAS",
        "Orla Gas",
        "Velmor Freigh",
        "Velmor Fraight",
        "Drémo Énergie",
        "Dremo Énergie",
    ]
    + [
        'Say "When", Sons',
        " Edge ",
        "Two\r\nLines",
        "Back\\slash",
        "",
        "Orla Gas Ltd.",
        "Ab",
        "🚨",
    ]
)
RAW_COMPANY_NAMES = COMPANY_NAMES + [
    *(
        None,
        " ",
        "\xa0\t",
        "Ltd.",
        "orla  gas, inc.",
        "VELMOR FREIGHT PVT. LTD",
        "Orla Co-op",
    ),
    *(
        "Écorp Limited",
        "d'oro o'neil",
        "Velmor Freihgt",
        "elmor Freigh",
        "Velmr Freightt",
        "B",
        "Xy",
    ),
]
WORDS = "leak fire audit strike recall breach depot plant yard 17 2026".split()
COUNTRIES = ["India", "india", "United States", " Japan", "Côte D'Ivoire", "", None]
SOURCES = [
    "Wire",
    "Wire",
    "wire",
    "Ledger",
    "",
    None,
    *(f"Outlet {n}" for n in range(12)),
]

# Values that pass and fail validation for each raw field.
VALID_VALUES = {
    "event_id": [None, "", " ", "e-1", " E-1", *(f"E-{n}" for n in range(60))],
    "company_name": RAW_COMPANY_NAMES,
    "category": [
        *CATEGORIES,
        "Cyber-Security",
        "IT",
        "-",
        " ",
        "illegal",
        "FINANCE\xa0",
        "cyber",
    ],
    "severity": ["1", "5", "5", "4", " 3 ", "5.9", "+2", "4.", "3e0", "0.4E1", "05"],
    "confidence": [
        "1",
        "1",
        "0.9",
        "0.9",
        ".5",
        "0",
        "0.125",
        "1e-2",
        "0.24",
        "0.25",
        "\t0.7",
    ],
    "published_at": [
        *(
            "2026-07-24T12:00:00Z",
            "2026-07-24T12:00:00Z",
            "2026-7-17t0:0:0z",
            "2026-06-24",
        ),
        *(
            "2026-07-16T23:59:59+05:30",
            "2026-06-23T23:59:59-0400",
            " 2026-07-20  9:05:00",
        ),
        *("2026/08/03 09:05", "3-7-2026", "JULY 3, 2026", "03 jul 2026", "May 3, 2026"),
    ],
    "country": [
        *COUNTRIES,
        "USA",
        "u.s.a.",
        " united\xa0 kingdom",
        "US",
        "guinea-bissau",
        "a  b",
    ],
    "source": [*SOURCES, "  ", " Wire "],
}
INVALID_VALUES = {
    "category": [None, "", "supplychain", "weather", "100%s"],
    "severity": [
        None,
        "",
        " ",
        "0",
        "0.9",
        "6",
        "-2",
        "4d",
        "nan",
        "inf",
        "1e999",
        "3/5",
    ],
    "confidence": [
        None,
        "",
        "1.01",
        "-0.1",
        "72%",
        "0,72",
        "0.5f",
        "nan",
        ".",
        "0x1p-1",
    ],
    "published_at": [
        *(None, "", " ", "2026-02-30", "2026-07-03T09:05:00", "2026-07-03T09:05:00.5Z"),
        *(
            "26-07-03",
            "2026-07-03 24:00:00",
            "3 July 2026",
            "Sept 3, 2026",
            "07/03/2026",
        ),
    ],
}


def _random_description(rng: Random) -> str | None:
    if rng.random() < 0.4:
        return rng.choice(
            [None, "", "οκ", "Details to follow.", " DETAILS to\xa0follow!\n"]
        )
    return rng.choice([" ", ", ", '" \\']).join(rng.choices(WORDS, k=rng.randint(1, 9)))


def _random_raw_record(rng: Random) -> dict:
    record = {field: rng.choice(values) for field, values in VALID_VALUES.items()}
    record.update(
        {
            field: rng.choice(values)
            for field, values in INVALID_VALUES.items()
            if rng.random() < 0.07
        }
    )
    return {**record, "description": _random_description(rng)}


def _random_stored_event(rng: Random) -> dict:
    age_days = rng.choice(
        [-40, -1, 0, 2, 6, 7, 8, 9, 23, 29, 30, 31, 32, 61, 182, 183, 400]
    )
    return {
        "event_id": rng.choice(VALID_VALUES["event_id"]),
        "company_name": rng.choice(COMPANY_NAMES),
        "category": rng.choice(CATEGORIES[: rng.choice([1, 6])]),
        "severity": rng.randint(1, 5),
        "confidence": rng.choice([0.0, 0.1, 0.25, 0.70005, 0.875, 1.0, rng.random()]),
        "published_at": NOON
        - timedelta(age_days, seconds=rng.choice([43200, 0, -43199])),
        "country": rng.choice(COUNTRIES),
        "source": rng.choice(SOURCES),
        "description": _random_description(rng),
    }


def _random_json_records(rng: Random) -> str:
    def make_record() -> str:
        record_json = json.dumps(
            _random_raw_record(Random(rng.randrange(40))),
            ensure_ascii=rng.random() < 0.5,
        )
        edge_cases = [
            "{}",
            '{"severity": 4.50, "confidence": 5E-1, "Country": "x", "n": [1, {"a": -2}]}',
        ]
        return rng.choice(edge_cases) if rng.random() < 0.15 else record_json

    return "[" + ",\n ".join(make_record() for _ in range(rng.randint(0, 6))) + "]"


def _maybe_corrupt(rng: Random, body: str) -> str | None:
    corrupt_bodies = [
        None,
        "",
        "null",
        "<html>",
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        body + " x",
    ]
    return rng.choice(corrupt_bodies) if rng.random() < 0.2 else body


def _responses(rng: Random, pull_id: int) -> list[dict]:
    last_page = rng.randint(0, 6)
    rows = []
    for page in range(last_page + 1):
        has_more = (
            "true"
            if page < last_page
            else rng.choice(["false", "null", '"true"', "1", "true"])
        )
        for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 4, 4, 4, 5])):
            valid_body = f'{{"page": 9, "has_more": {has_more}, "results": {_random_json_records(rng)}}}'
            rows.append(
                {
                    "pull_id": pull_id,
                    "page": page,
                    "requested_at": NOON + timedelta(minutes=rng.randrange(300)),
                    "http_status": rng.choice([200] * 12 + [None, 500, 503, 503]),
                    "retry_after": rng.choice([None, 0, 5]),
                    "body": _maybe_corrupt(
                        rng, rng.choice([valid_body] * 20 + ["{}", f"[{valid_body}]"])
                    ),
                }
            )
    return rows


def random_csv_body(rng: Random) -> str:
    """Generate well-formed CSV text with missing fields, extra fields and empty lines."""
    line_terminator = rng.choice(["\n", "\r\n", "\r"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(EVENT_FIELDS)
    for _ in range(rng.randint(0, 12)):
        fields = [*_random_raw_record(rng).values(), "surplus"]
        writer.writerow(fields[: rng.choice([9] * 8 + [0, 1, 4, 10])])
    body = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
    return body.removesuffix(rng.choice(["", line_terminator]))


def _random_search(rng: Random, filter_values: dict[str, list]) -> dict:
    return {
        name: rng.choice(values)
        for name, values in filter_values.items()
        if rng.random() < 0.45
    }


def _generate_table_rows(rng: Random) -> dict[str, list[dict]]:
    date_bounds = [
        "",
        "2026-07-17",
        "2026-06-24T00:00:00",
        "2026-07-24T17:30:00+05:30",
        "2026-02-30",
    ]
    date_bounds += [
        "2026-07-17T12:00:00Z",
        "2026-07-16T12:30:00-23:30",
        " 2026-07-17",
        "2026-07-17\n",
    ]
    event_filters = {
        "company": RAW_COMPANY_NAMES,
        "category": [*VALID_VALUES["category"], "", "weather"],
        "min_score": [0.0, 40.0, 70.0],
        "country": [*VALID_VALUES["country"], " "],
        "start_date": date_bounds,
        "end_date": date_bounds,
    }
    company_filters = {
        "risk_level": ["", "low", "Medium", "HIGH", " high", "none"],
        "country": [*VALID_VALUES["country"], " ", "japan", " INDIA\t"],
        "minimum_score": [0.0, 40.0, 52.5],
        "row_limit": [-1, 0, 1, 3, 1000, 5000],
    }
    return {
        "raw_events": [
            {
                "channel": rng.choice(["API", "CSV"]),
                "received_at": NOON
                + timedelta(
                    hours=12 * rng.randint(-3, 3), microseconds=rng.choice([0, 0, 1])
                ),
                **_random_raw_record(rng),
            }
            for _ in range(700)
        ],
        "stored_events": [_random_stored_event(rng) for _ in range(350)],
        "feed_responses": [
            row for pull in range(40) for row in _responses(rng, pull * 7 - 20)
        ],
        "feed_snapshots": [
            {
                "saved_at": NOON,
                "body": _maybe_corrupt(
                    rng, "{}" if n == 3 else _random_json_records(rng)
                ),
            }
            for n in range(36)
        ],
        "csv_files": [
            {"file_name": "a.csv", "delivered_at": NOON, "body": body}
            for body in [
                None,
                "",
                *[random_csv_body(rng)] * 2,
                *(random_csv_body(rng) for _ in range(20)),
            ]
        ],
        "company_lookups": [
            {"requested_at": NOON, "company_name": name}
            for name in RAW_COMPANY_NAMES + RAW_COMPANY_NAMES[::3]
        ],
        "event_searches": [_random_search(rng, event_filters) for _ in range(120)],
        "company_searches": [_random_search(rng, company_filters) for _ in range(50)],
        "pair_labels": [
            {
                "left_id": rng.randrange(360) * 7 - 20,
                "right_id": rng.randrange(5) * 7 - 20,
                "same_incident": rng.choice([True, False, None]),
            }
            for _ in range(60)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write the tables to Parquet in random row order, with non-contiguous ids starting below zero."""
    rng = Random(seed)
    for name, rows in _generate_table_rows(rng).items():
        id_column = TABLES[name].split()[0]
        rows = [{id_column: n * 7 - 20, **row} for n, row in enumerate(rows)]
        if name in ("feed_responses", "company_lookups"):
            rows += rows[::5] * 2
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), output_dir / f"{name}.parquet")
    return str(output_dir)
