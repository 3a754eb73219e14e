"""Small input tables with many edge cases, ties and duplicates.

All data is synthetic, and the CSV records are deliberately malformed.
"""

import csv
import io
import random
from datetime import datetime

from pinkslip import schemas
from pinkslip.sources import tables as inputs

# Keep cardinality low so that groups tie and averages land on .5 rounding boundaries.
_COLUMN_VALUES = {
    "company": [
        *["Northwind Labs"] * 12,
        *(f"Firm {i}" for i in range(34)),
        *(
            " Northwind Labs",
            "NORTHWIND LABS\xa0",
            "Northwind Lab",
            "Nortwind Lab",
            "Northwind-Labs.",
        ),
        *(
            "Café Européen",
            "Cafe\u0301 Européen",
            "CAFÉ EUROPÉEN",
            "Cafe Européen",
            "Ромашка",
            "РОМАШКА",
        ),
        *(
            "Rocket 🚀 Works",
            "Rocket Works",
            "Ａcme",
            "🚀",
            'Say "Hi", Inc.',
            "Back\\slash\\",
            "#1",
        ),
        *(
            "Two\nLines",
            "Two\r\nLines",
            "Car\rriage",
            "NA",
            "Unknown",
            "...",
            "---",
            "",
            " ",
            None,
            None,
        ),
    ],
    "industry": ["Hardware"] * 4
    + ["AI", "AI", "hardware", "Hardware\t", "Énergie", "*", "Unknown", "", " ", None],
    "country": ["United States"] * 5
    + [
        "united kingdom",
        "India",
        "\u3000India",
        "Côte d'Ivoire",
        "x' OR 'a'='a",
        "a\\b",
        "Unknown",
        "",
        None,
    ],
    "stage": ["Seed", " Series A", "Unknown", "", None],
    "date": [
        *(
            "2020-02-29",
            "2022-01-01",
            "1/1/2022",
            "2022-09-11",
            "2022-09-11 00:30:00",
            "12/31/2022",
        ),
        *(
            "2023-01-15",
            "01/15/2023",
            "2023-01-15 23:59:59",
            "2023-04-02",
            "2023-12-31 23:59:59",
            "2025-01-01",
        ),
        *(
            "2025-06-30 12:00:00",
            "2023-02-29",
            "31/12/2022",
            "2023-01-15\n",
            " 2023-01-15",
            "2023-01",
            "",
            None,
        ),
    ],
    "total_laid_off": [
        1,
        2,
        2,
        3,
        4,
        5,
        10,
        2500,
        0,
        -0.0,
        -3,
        0.75,
        2.5,
        -1.5,
        None,
        None,
        None,
    ],
    "percentage_laid_off": [0.1, 0.15, 0.0001, 0.0002, 1, 15, 0, None, None, None],
    "funds_raised": [0, -0.0, 2.5, 100, None],
    "hq_city": ["Lyon, Old Town", " Pune ", None],
    "source_url": [
        "https://news.example/1",
        "https://news.example/1 ",
        "https://news.example/" + "x" * 9000,
        None,
    ],
}

_HEADERS = [
    ",".join(schemas.EVENTS.names),
    " Date ,COMPANY,Total Laid Off,Funds Raised Millions,Country,Industry,Percentage Laid Off",
    "company,notes,,date,total_laid_off,Company,funds_raised_millions,funds_raised,hq  city,industry",
]
_EDGE_CASE_NUMBERS = [
    "1e3",
    " 45 ",
    ".5",
    "1.",
    "+70",
    "007",
    "1,200",
    "12d",
    "15%",
    "inf",
    "1e999",
    "0x10",
    "N/A",
    "nan",
]
_EDGE_CASE_RECORDS = [
    "",
    " ",
    ",,",
    '""',
    'Acme,"cut off',
    'Ac"me,x',
    '"Acme"x,y',
    "a," * 12,
    "Short",
    _HEADERS[0],
]


def _generate_event(rng: random.Random) -> dict:
    return {column: rng.choice(choices) for column, choices in _COLUMN_VALUES.items()}


def _generate_raw_events(rng: random.Random) -> list[dict]:
    events = [_generate_event(rng) for _ in range(500)]
    cross_source_duplicates = [
        event | {"source_url": "https://news.example/2"}
        for event in rng.sample(events, 40)
    ]
    return events + cross_source_duplicates + rng.choices(events[:20], k=80)


def _generate_csv_record(rng: random.Random, header: str) -> str:
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_RECORDS)
    row = _generate_event(rng) | {
        column: rng.choice(_EDGE_CASE_NUMBERS)
        for column in schemas.NUMERIC_COLUMNS
        if rng.random() < 0.2
    }
    columns = (
        name.strip().lower().replace(" ", "_").removesuffix("_millions")
        for name in header.split(",")
    )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        map(row.get, columns)
    )
    return buffer.getvalue().removesuffix("\r\n")


def _generate_deliveries(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    files = [
        (
            file_id,
            f"{file_id}.csv",
            _HEADERS[file_id % 3],
            datetime(2021 + file_id, 1, 1),
        )
        for file_id in range(6)
    ]
    # The last file has no records, and one orphan record has no matching file.
    records = [
        (file_id, _generate_csv_record(rng, header))
        for file_id, _, header, _ in files[:-1]
        for _ in range(70)
    ]
    records += [(3, text) for _, text in records[:20]] + [(99, "Orphan,AI")]
    return files, [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_change_feed(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2022, 9, 11),
        datetime(2023, 1, 31, 23, 59, 59),
        datetime(2023, 2, 1),
        datetime(2024, 5, 5),
    ]
    changes = [
        _generate_event(rng)
        | {
            "change_id": change_id,
            "report_id": rng.randrange(120),
            "changed_at": rng.choice(timestamps),
        }
        | {"retracted": rng.random() < 0.2}
        for change_id in range(300)
    ]
    return rng.sample(changes + changes[:40], 340)


_SLICE_REQUESTS = [
    ("Hardware", "United States", 2022, 2023, 3),
    ("Hardware", "United States", 2022, 2023, 3),
    ("hardware", "UNITED%", 2020, 2026, -1),
    ("AI", "%", 2023, 2022, 0),
    ("%", "%", 2020, 2026, 1000),
    ("_I", "%i%a", 2020, 2026, 2),
    ("", "", 2020, 2026, -5),
    ("énergie", "%", 2020, 2026, 2),
    ("Énergie", "c_te d'ivoire", 2020, 2026, 2),
    ("*", "a\\b", 2020, 2026, 2),
    (".*", "%\\", 2020, 2026, 2),
    (None, "%", 2020, 2026, 2),
    ("AI", None, 2020, 2026, None),
    ("Unknown", "%", None, 2026, 1),
]

_FILTER_STATES = [
    (None, None, None),
    ([], [], []),
    (None, None, ["India"]),
    (["Hardware", "AI", "AI"], [2022, 2023, 2023], None),
    (["*"], None, None),
    (["", None], [None, 2023], []),
    ([None], None, None),
    (["Unknown"], [2020], ["United States", ""]),
    (["Shipbuilding"], None, None),
    (None, [1999], None),
]


def generate_tables(seed: int = 7) -> list[tuple[inputs.InputTable, list]]:
    """Return each input table with its generated rows. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    files, records = _generate_deliveries(rng)
    return [
        (inputs.RAW_EVENTS, _generate_raw_events(rng)),
        (inputs.DELIVERED_FILES, files),
        (inputs.DELIVERED_RECORDS, records),
        (inputs.CHANGE_FEED, _generate_change_feed(rng)),
        (
            inputs.SLICE_REQUESTS,
            [
                (request_id, *request)
                for request_id, request in enumerate(_SLICE_REQUESTS)
            ],
        ),
        (
            inputs.SLICER_STATES,
            [(state_id, *state) for state_id, state in enumerate(_FILTER_STATES)],
        ),
    ]
