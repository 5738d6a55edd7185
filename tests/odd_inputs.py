"""Synthetic input tables with a high proportion of edge cases.

Values are sampled from small pools, so ties, zero totals, duplicate ids and missing months are frequent.
Keys are skewed: one customer, transaction id, merchant, file and upload each account for about a third
of their table.
"""

import random
from datetime import datetime, timedelta

from spendcells.plans.feed import BYTE_ORDER_MARK
from spendcells.schema import CATEGORIES, GOLD_COLUMNS, TXN_COLUMNS
from spendcells.warehouse.target import TABLE_NAME
from tests.helpers import txn

CUSTOMER_IDS = [
    *[f"CUST{n:04d}" for n in range(0, 44, 2)],
    "CUST10000",
    "CUST9999",
    "cust0004",
    "NULL",
    "X" * 17,
]
SPECIAL_IDS = ["IDLE", "SPLIT", "TINY"]
UNKNOWN_CUSTOMER_IDS = [None, "", "CUST0001", " CUST0002", "Cust0004 ", "CUST0777"]
CITIES = ["Alby"] * 4 + [
    "Brook",
    " Alby",
    "Alby ",
    "A, B",
    'A "B"',
    "back\\slash",
    "two\nlines",
    "é" * 32,
    "é" * 33,
]
MISSING_VALUES = [None, "", "NULL"]
VALID_DATES = [
    "2024-11-30",
    "2024-12-31",
    *[f"2025-{month:02d}-{day:02d}" for month in (1, 3, 4, 5, 6) for day in (1, 9)],
]
INVALID_DATES = [None, "", "2025-02-29", "2025-1-5", "01/02/2025", "0000-00-00"]
INVALID_DATES += [" 2025-01-01", "2025-01-01T", "2025-01-01\n"]
VALID_AMOUNTS = [
    "10",
    "10.00",
    "-10",
    "5.",
    "0",
    "-0.004",
    "0.005",
    " 2.5e1 ",
    "\t+20\n",
    ".01",
    "33.335",
    "-7.50",
]
INVALID_AMOUNTS = [
    None,
    "",
    "NA",
    "NaN",
    "$5",
    "1,200.50",
    "9999999999.995",
    "1e",
    "٣",
    "5\xa0",
    "1_0",
    "--1",
]
VALID_SPELLINGS = ["groceries ", "DINING", " Fuel", "  tRAVEL  "]
INVALID_SPELLINGS = [
    None,
    "",
    "  ",
    "\tFuel",
    "Fuel\xa0",
    "dınıng",
    "CAFÉS",
    "pet  care",
    "e-tickets",
]
INVALID_FIELDS = [
    "",
    '""',
    "NULL",
    '"NULL"',
    "x" * 33,
    "1e15",
    "\t1",
    "9.5",
    "999.9999995",
    "1,2",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    customers = [
        (customer_id, *_generate_attributes(rng))
        for customer_id in [*CUSTOMER_IDS, *SPECIAL_IDS, ""]
    ]
    refresh_rows = [
        *customers[:12],
        *[
            (
                rng.choice(CUSTOMER_IDS + UNKNOWN_CUSTOMER_IDS * 3),
                *_generate_attributes(rng),
            )
            for _ in range(25)
        ],
    ]
    uploads = _generate_uploads(rng)
    return {
        "card_customers": customers,
        "card_txns": _generate_transactions(rng),
        "customer_refresh": [(3 * i, *row) for i, row in enumerate(refresh_rows)],
        "feed_lines": _generate_feed_lines(rng),
        "stage_uploads": uploads,
        "stage_lines": _generate_stage_lines(rng, [row[0] for row in uploads] + [999]),
        "load_log": _generate_load_log(rng),
    }


def _sample_value(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.1,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _generate_attributes(rng: random.Random) -> tuple:
    return tuple(
        _sample_value(rng, pool, MISSING_VALUES)
        for pool in (CITIES, ["Silver", "Gold", "gold"], ["18-25", "56plus"])
    )


def _generate_raw_transaction(rng: random.Random, ids: int) -> tuple:
    return (
        _sample_value(rng, [f"T{rng.randrange(ids)}"], ["HOT"] * 8 + [None, ""], 0.33),
        _sample_value(rng, CUSTOMER_IDS + ["CUST0006"] * 13, UNKNOWN_CUSTOMER_IDS),
        _sample_value(rng, VALID_DATES, INVALID_DATES),
        _sample_value(
            rng,
            ["M0"] * 7 + [f"M{n}" for n in range(1, 15)],
            [None, "", "m1", "M1 ", "😀"],
        ),
        _sample_value(rng, [*CATEGORIES, *VALID_SPELLINGS], INVALID_SPELLINGS),
        _sample_value(rng, VALID_AMOUNTS, INVALID_AMOUNTS),
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    raw_rows = [_generate_raw_transaction(rng, ids=2500) for _ in range(1800)]
    for original in rng.sample(raw_rows, 400):
        replacement, changed_index = _generate_raw_transaction(
            rng, ids=1
        ), rng.randrange(1, 9)
        raw_rows.append(
            tuple(
                replacement[i] if i == changed_index else value
                for i, value in enumerate(original)
            )
        )
    # The second timestamp falls in the DST gap of the test session's time zone.
    arrival_times = [
        datetime(2025, 1, 8, 23),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 1),
        datetime(2025, 6, 17),
    ]
    arrival_times += [
        datetime(2025, 1, 9) + timedelta(hours=97 * step) for step in range(45)
    ]
    rows = [(*row, rng.choice(arrival_times)) for row in raw_rows]
    for month in range(1, 7):
        purchases = [("Travel", "90"), ("Fuel", "1"), ("Fuel", "1")]
        rows += [
            txn(f"S{month}{n}", "SPLIT", f"2025-0{month}-02", "M0", *item)
            for n, item in enumerate(purchases)
        ]
    rows += [
        txn("W1", "TINY", "2025-01-02", category="Health"),
        txn("W2", "TINY", "2025-02-02", category="Dining"),
    ]
    extreme_share_purchases = [("Travel", "9999999999.99"), ("Fuel", "-9999999999.98")]
    return rows + [
        txn(f"Y{n}", "TINY", "2025-05-02", "ALONE", *item)
        for n, item in enumerate(extreme_share_purchases)
    ]


def _format_csv_line(rng: random.Random, values) -> str:
    texts = [value or "" for value in values]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    return ",".join(
        q if set(text) & set(',"') or rng.random() < 0.1 else text
        for text, q in zip(texts, quoted)
    )


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(TXN_COLUMNS)
    headers = [
        header,
        BYTE_ORDER_MARK + header.upper(),
        BYTE_ORDER_MARK * 2 + header,
        header + ",extra",
        "",
        None,
    ]
    rows = [("only_header.csv", 1, header)]
    for file_index, first_line in enumerate(headers):
        lines = [
            _format_csv_line(rng, _generate_raw_transaction(rng, ids=3000))
            for _ in range(60 if file_index else 150)
        ]
        lines += [
            lines[0],
            lines[0],
            lines[1] + ",",
            "T1,short",
            header,
            "",
            "   ",
            "\t",
            ",,,,,",
        ]
        rows += [
            (f"f{file_index}.csv", line_no, line)
            for line_no, line in enumerate([first_line, *lines], 1)
        ]
    return [row for row in rows if row[2] is not None]


def _generate_file_identity(rng: random.Random) -> tuple[str, str]:
    return f"cells_{rng.randrange(40)}.csv", rng.choice(["aa", "AA"])


def _generate_uploads(rng: random.Random) -> list[tuple]:
    timestamps = [datetime(2025, 6, day) for day in (2, 14, 15, 29)]
    small_uploads = [
        (
            n,
            *_generate_file_identity(rng),
            rng.choice(timestamps),
            rng.choice([None, 0, 4]),
        )
        for n in range(1, 60)
    ]
    return [(0, "large.csv", "ff", timestamps[1], 100), *small_uploads]


def _generate_stage_lines(rng: random.Random, upload_ids: list[int]) -> list[tuple]:
    rows = []
    for upload_id in upload_ids:
        lines = [",".join(GOLD_COLUMNS)] if upload_id % 13 != 12 else []
        for _ in range(25 if upload_id == 0 else rng.choice([0, 1, 1, 2])):
            customer_fields = (
                rng.choice(CUSTOMER_IDS[:20]),
                rng.choice(CITIES[:-1]),
                "Gold",
                "18-25",
            )
            month = f"2024-0{rng.randint(7, 9)}"
            for i, category in enumerate(sorted(rng.choices(CATEGORIES, k=4))):
                measures = (
                    rng.choice(["1", " 2.5 ", "1e1"]),
                    _sample_value(rng, ["25.004"], ["-25.005", "26"]),
                    "100",
                    _sample_value(rng, ["0.25"], ["0.2501", "0.2501005"], 0.2),
                    _sample_value(
                        rng, ["0.5" if i == 0 else "0"], ["0", "1", "2"], 0.2
                    ),
                )
                fields = [
                    _format_csv_line(rng, [value])
                    for value in (*customer_fields, month, category, *measures)
                ]
                if upload_id % 4 == 1:
                    fields[rng.randrange(11)] = rng.choice(INVALID_FIELDS)
                lines.append(",".join(fields))
        lines += [""] * (upload_id % 20 == 7)
        rows += [(upload_id, line_no, line) for line_no, line in enumerate(lines, 1)]
    return rows


def _generate_load_log(rng: random.Random) -> list[tuple]:
    boundaries = [datetime(2025, 6, 24), datetime(2025, 7, 1)]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]
    tables = [TABLE_NAME, TABLE_NAME, "GOLD_SANDBOX"]
    statuses = ["LOADED", "LOAD_FAILED", "LOAD_SKIPPED"]
    return [
        (
            n,
            rng.choice(tables),
            *_generate_file_identity(rng),
            rng.choice(timestamps),
            4,
            rng.choice([None, 4]),
            rng.choice(statuses),
        )
        for n in range(50)
    ]
