"""Generate random test tables with frequent edge cases. All data, including the malformed files, is synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from tests.helpers import make_delivery, month, make_sales_file

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ZERO_WIDTH_SPACE = chr(0x200B)

ACCOUNTS = [
    *"ABCDEFGHIJKL",
    "a",
    " A",
    "",
    "null",
    'say "hi", ok',
    "two\nlines",
    "Яр",
    chr(0xFF21),
    chr(0x1F33C),
    None,
]
ALIASES = [
    (7, "Quandrivexx", "Quandrivex"),
    (2, "QDX", "Quandrivex"),
    (9, "QDX", "Plimsorin"),
    (3, "Plimsorin", "Plimsorin"),
    (8, "Plimsorin", "Plimsorin"),
    (4, 'Drozzafen, "forte"', "Drozzafen"),
    (5, "Drozzafén", "Drozzafen"),
    (1, "Plimsorin ", "Drozzafen"),
    (6, "never typed", "Drozzafen"),
]
PRODUCT_NAMES = [
    *["Quandrivexx", "QDX", "Plimsorin"] * 5,
    *['Drozzafen, "forte"', "Drozzafén", " QDX", "Plimsorin "],
    *[f"{WIDE_SPACE}Quandrivexx\r\n", f"QDX{NO_BREAK_SPACE}\x1f"],
    *[
        "Quandrivex",
        "qdx",
        "QDXX",
        "Drozzafen",
        f"QDX{ZERO_WIDTH_SPACE}",
        "",
        "  ",
        "remark " * 30,
        None,
    ],
]
EVENT_TYPES = [
    "call",
    "call",
    "visit",
    "Visit",
    " visit ",
    "DÉMO",
    "",
    None,
    'note, "long"\nsecond line',
]
INVALID_DATES = [
    *[None, "", " 2021-03-01", "2021-03-01\n", "2021-03-01 09:30"],
    *["01/03/2021", "2021-02-29", "0000-01-01", "2021-3"],
]
MONTHS = [month_num for month_num in range(1, 27) if month_num != 5]


def generate_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[tuple]]:
    """Generate rows for every input table; ``size`` is the ``sale_records`` row count before adding duplicates."""
    rng = Random(seed)
    paths = [
        f"sales-d{depot}-{month(month_num)}.json"
        for depot in range(4)
        for month_num in range(1, 7)
    ]
    paths += [
        "extra.json",
        "old/sales-d0-2021-01-01.json",
        "sales-d0-2029-01-01.JSON",
        "notes.txt",
    ]
    refresh_paths = [*paths, f"sales-d0-{month(7)}.json", f"sales-d9-{month(1)}.json"]
    areas = [1, 1, 1, 2, 3, 4, None]
    return {
        "product_aliases": ALIASES,
        "sale_records": _add_duplicates(rng, [_random_sale(rng) for _ in range(size)]),
        "crm_events": _add_duplicates(
            rng, [_random_event(rng) for _ in range(size // 3)]
        ),
        "rival_events": _add_duplicates(
            rng, [_random_event(rng) for _ in range(size // 8)]
        ),
        "sales_files": [(path, _random_sales_content(rng)) for path in paths],
        "sales_refreshes": [
            make_delivery(
                delivery_id,
                rng.choice(refresh_paths),
                _random_sales_content(rng),
                arrived=delivery_id % 9,
            )
            for delivery_id in rng.sample(range(-5, 99), 50)
        ],
        "crm_files": [(f"team-{i}.csv", _random_crm_content(rng)) for i in range(20)],
        "account_areas": [(account, rng.choice(areas)) for account in ACCOUNTS[1:-1]],
        "allergy_surveys": _add_duplicates(
            rng, [_random_wave(rng, wave_id, areas) for wave_id in range(size // 6)]
        ),
        "weather_reports": _add_duplicates(
            rng, [_random_report(rng, areas) for _ in range(size // 6)]
        ),
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows += rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_account(rng: Random, *extra_accounts: str) -> str | None:
    return "B" if rng.random() < 1 / 3 else rng.choice([*ACCOUNTS, *extra_accounts])


def _random_date(rng: Random) -> date:
    return month(rng.randint(-1, 28), rng.randint(1, 28))


def _random_sale(rng: Random) -> tuple:
    month_num = rng.choice(MONTHS)
    sale_date = month(month_num, rng.choice([1, 1, 1, 28]))
    created_at = datetime(sale_date.year, sale_date.month, 1) + timedelta(
        hours=12 * rng.choice([-9, 0, 20, 41, 61, 62, 150, 700])
    )
    units = 0 if month_num == 9 else rng.choice([-3, -1, 0, 1, 1, 2, 2, 3, 5, 8, 90])
    account = _random_account(rng, "buys only", f"rare {rng.randrange(25)}")
    return (
        account,
        rng.choice(PRODUCT_NAMES),
        _maybe_null(rng, sale_date),
        _maybe_null(rng, units),
        _maybe_null(rng, created_at),
    )


def _random_event(rng: Random) -> tuple:
    day = _random_date(rng)
    date_str = rng.choice(
        [day.isoformat()] * 6
        + [f"{day.year}-{day.month}-{day.day}", rng.choice(INVALID_DATES)]
    )
    return (
        _random_account(rng, "never buys", f"rare {rng.randrange(25)}"),
        rng.choice(EVENT_TYPES),
        date_str,
    )


def _random_wave(rng: Random, wave_id: int, areas: list[int | None]) -> tuple:
    counts = _maybe_null(rng, rng.choice([0, 20, 50, 80])), _maybe_null(
        rng, rng.randint(-1, 24)
    )
    return wave_id, rng.choice(areas), _maybe_null(rng, _random_date(rng)), *counts


def _random_report(rng: Random, areas: list[int | None]) -> tuple:
    readings = rng.choice([None, rng.randint(-5, 30)]), _maybe_null(
        rng, rng.randint(0, 40)
    )
    return rng.choice(areas), _maybe_null(rng, _random_date(rng)), *readings


def _random_file_record(rng: Random) -> dict:
    account, product, sale_date, units, created_at = _random_sale(rng)
    fields = {
        "acct_id": account,
        "product_name": product,
        "unit_sales": units,
        "channel": rng.choice(["web", 7, None]),
    }
    fields |= {
        "date": sale_date and str(sale_date),
        "created_at": created_at and str(created_at),
    }
    corruptions = [
        ("acct_id", 12),
        ("unit_sales", "3"),
        ("unit_sales", 2.0),
        ("date", "2021-1-1"),
        ("date", "2021-02-30"),
    ]
    corruptions += [("created_at", "2021-01-01T08:00:00"), ("product_name", ["QDX"])]
    corruptions += [("Unit_Sales", 4), ("more", {"date": 1})]
    fields |= {name: value for name, value in corruptions if rng.random() < 0.03}
    return dict(rng.sample(list(fields.items()), len(fields) - (rng.random() < 0.2)))


def _random_sales_content(rng: Random) -> str:
    records = [_random_file_record(rng) for _ in range(rng.choice([0, 1, 15, 30, 30]))]
    valid = make_sales_file(*records)
    payload = json.dumps(records)
    malformed = [
        "",
        valid[:-3],
        f"{valid} x",
        f" {valid}",
        payload,
        json.dumps([payload, payload]),
    ]
    malformed += [
        json.dumps([payload[:-1]]),
        make_sales_file(*records, None),
        make_sales_file(*records, 1),
        json.dumps(["{}"]),
    ]
    return (
        rng.choice(malformed) if rng.random() < 0.3 else valid + rng.choice(["", "\n"])
    )


def _random_crm_content(rng: Random) -> str:
    header = rng.sample(
        ["acct_id", "event_type", rng.choice(["date"] * 6 + ["Date"]), "note"], 4
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
    writer.writerow(header)
    for _ in range(rng.choice([0, 20, 40, 40])):
        values = dict(
            zip(("acct_id", "event_type", "date"), _random_event(rng), strict=True)
        )
        fields = [
            values.get(name, rng.choice(EVENT_TYPES)) for name in [*header, "surplus"]
        ]
        writer.writerow(fields[: rng.choice([0, 2, 4, 4, 4, 4, 4, 5])])
    return rng.choice(
        [buffer.getvalue()] * 8 + [buffer.getvalue().removesuffix(line_ending), ""]
    )
