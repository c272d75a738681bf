"""Small tables that consist mostly of edge cases. All values, people and numbers are synthetic.

Values are sampled from short lists with a fixed seed to produce exact duplicates, near
duplicates, timestamp ties, and timestamps that fall exactly on the queries' cutoffs.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrinse.tables import SCHEMAS, TEXT_COLUMNS, table_path

BLANK_VALUES = [None, "", "  "]
ACCOUNTS = [
    "000000000018",
    "18",
    " 18 ",
    "000000000026",
    "N/A",
    "\t",
    " ",
    "😀",
    "ｚ",
    "1" * 13,
]
SSNS = [
    "900-00-0001",
    "900000001",
    "900 00 0002",
    "900-00-0002",
    "000-00-0000",
    "900-00-0001\n",
]
GENDERS = ["F", "F", "M", "f", " F", "Ｆ", "U", None, ""]
DATES = [
    *[
        "2024-12-31",
        "2025-01-01",
        "2024-02-29",
        "2000-02-29",
        "2010-02-28",
        "2010-03-01",
    ],
    *[
        "1900-01-01",
        "1899-12-31",
        "2099-12-31",
        "2100-01-01",
        "0000-01-01",
        "1582-10-10",
    ],
    *[
        "2023-02-29",
        "2023-00-15",
        "2023-13-01",
        "2023-01-00",
        "2023-01-32",
        "0000-00-00",
    ],
    *["2024-01-15\n", "2024-01-15\r\n", "2024-01-15\n\n", " 2024-01-15", "2024-01-15 "],
    *[
        "２０２４-０１-１５",
        "２０２４-１３-１５",
        "𝟐𝟎𝟐𝟒-𝟎𝟏-١٥",
        "2024-1-5",
        "2024/1/05",
        "2024-01/05",
    ],
    *[
        "1/5/2024",
        "13/5/2024",
        "31.12.2024",
        "20240105",
        "2024-01-05 99:99:99",
        "2024-01-05T10",
    ],
    *BLANK_VALUES,
]
TIMES = [
    "23:59:00",
    "23:59:59",
    "00:00:00",
    "00:01:00",
    "00:03:00",
    "24:00:00",
    "1:00:00",
    None,
]
AMOUNTS = [
    *[
        "5",
        "5.0",
        "05.00",
        "-0",
        "-12.3",
        "9999999999.99",
        "10000000000",
        "1.234",
        ".5",
        "5\n",
    ],
    *["$1,234.50", "NaN", "1e3", "５", *BLANK_VALUES],
]
MERCHANTS = [
    "Café Nord",
    "Cafe Nord",
    "CAFÉ NORD",
    "A",
    "AB",
    "Shop #1",
    'The "X", Ltd',
    "😀 Mart",
]
RAW_MERCHANT_NAMES = [
    *MERCHANTS,
    " café  nord #12",
    "Caf Nrd",
    "shop #1 #2",
    "#7",
    "Mart",
    "Other",
    *BLANK_VALUES,
]
CATEGORIES = ["home", "Home ", "fee=2%", "a/b", "É", "😀", "ｚ", *BLANK_VALUES]
MEMOS = [
    None,
    None,
    "",
    "NULL",
    ' "a", b ',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "x" * 9000,
]
MEMOS += ['\x00"\x00', "\ufeff\u2028"]
LANDING_TIMESTAMPS = [
    *[datetime(2024, 3, 10, 2, 30), datetime(2024, 8, 25), datetime(2024, 9, 1)],
    *[
        datetime(2024, 9, 8, 0, 0, 0, 1),
        datetime(2024, 9, 30, 23, 59, 59),
        datetime(2024, 11, 1),
    ],
    *[
        datetime(2024, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
        datetime(2025, 2, 1),
    ],
    *[
        datetime(2025, 3, 1),
        datetime(2025, 3, 1, 6),
        datetime(2025, 4, 1),
        datetime(2025, 5, 1),
    ],
    *[
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 20),
    ],
]

HEADER = ",".join(TEXT_COLUMNS)
KEY_HEADER = "acct_num,ssn,gender"
FILE_BODIES = [
    *[
        "",
        "",
        "\ufeff",
        "\n\r\n",
        " ",
        '""',
        "\r",
        KEY_HEADER,
        f"\ufeff\ufeff{KEY_HEADER}\n1,2,F",
    ],
    f"{HEADER}\n1,2,3,F,5,6,7,8,9,10,11\n",
    f"{HEADER}\n1,2,3,F,5,6,7,8,9,10,11\n",
    f'\ufeff\r\n\n"gender",ssn,acct_num\r\n\r\nF,"a""b","x\r\n\r\ny"\n,"",\r\n \n""\nM,a\rb,c\r',
    f'{KEY_HEADER},memo,memo,,\n1,2,F,first,second,,\n"acct_num",ssn,gender,memo,memo,"",\n1,2\n,,,,,,,',
    f'{KEY_HEADER},DOB, amt\n1,2,F,"""","a,b"\n1,2,F,"""","a,b"',
    f'{KEY_HEADER}\n1,2,F\n1,12" pipe,F\n',
    f'{KEY_HEADER}\n1,"2"x,F\n',
    f'{KEY_HEADER}\n1,2,"F" \n',
    f'{KEY_HEADER}\n1,2,"F"\r',
    f'{KEY_HEADER},memo\n1,2,F,ok\n1,2,F,"cut',
    'acct_num,s"sn,gender\n1,2,F\n',
    '"acct_num\n,ssn,gender\n1,2,F\n',
    '"acct\nnum",ssn,gender,acct_num\n0,2,F,1\n',
    "acct_num,SSN,gender\n1,2,F\n1\n",
    "acct_num;ssn;gender\n1;2;F\n",
    f'{KEY_HEADER}\n1,2,"' + '""é\n' * 20_000 + '"\n' + "1,2,F\n" * 3_000,
]

_DATA_SOURCE_TEMPLATE = "dataSource: {{sourceLocation: '{}', sourceDataType: {}, destinationLocation: '{}', {}}}\n"
_TRIM_TRANSFORM = "{udfName: trim_spaces, udfFile: absent, returnType: string, features: [ssn, 7, null, SSN]}"
_SANITIZE_DATES_TRANSFORM = (
    "{udfName: sanitize_dates, returnType: string, features: [dob, dob]}"
)
_UPPER_TRANSFORM = "{udfName: upper_ascii, returnType: string, features: [merchant]}"
SPECS = [
    _DATA_SOURCE_TEMPLATE.format("in", "CSV", "out", "targetDataType: parquet")
    + f"transformSpecs: [{_TRIM_TRANSFORM}]",
    _DATA_SOURCE_TEMPLATE.format("../in", "parquet", "s3://b/*", "targetDataType: csv")
    + "transformSpecs: []",
    _DATA_SOURCE_TEMPLATE.format("x", "csv", "x", "targetDataType: csv")
    + f"transformSpecs: [{_SANITIZE_DATES_TRANSFORM}, {_UPPER_TRANSFORM}]",
    _DATA_SOURCE_TEMPLATE.format("in", "csv", "out", "targetDataType: xlsx")
    + "transformSpecs: []",
    _DATA_SOURCE_TEMPLATE.format("no rows", "csv", "out", "targetDataType: csv")
    + "transformSpecs: []",
    _DATA_SOURCE_TEMPLATE.format("in", "csv", "out", "targetDataType: csv")
    + "transformSpecs: [oops]",
    "- just a list",
    "a: [",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every service table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "raw_transactions": _generate_transactions(rng),
        "landing_files": [
            (f"a b/{i}.csv", 1 + i // 10, rng.choice(LANDING_TIMESTAMPS), body)
            for i, body in enumerate(FILE_BODIES)
        ],
        "account_records": _generate_records(rng),
        "account_reissues": _generate_reissues(rng),
        "statement_uploads": _generate_statements(rng),
        "fraud_reviews": [
            (
                review_id,
                txn_id,
                rng.choice([0, 0, 1, 2]),
                rng.choice(LANDING_TIMESTAMPS),
            )
            for review_id, txn_id in enumerate(
                ["", *[f"t{rng.randrange(70)}" for _ in range(80)]]
            )
        ],
        "merchants": [
            (99 - i, name, None) for i, name in enumerate([*MERCHANTS, "A", ""])
        ],
        "tenant_specs": [
            (tenant_id, "é" * 120 if tenant_id == 3 else "../same", spec)
            for tenant_id, spec in enumerate(SPECS, start=1)
        ],
    }


def _generate_transactions(rng: random.Random) -> list[tuple]:
    txn_ids = [f"t{i}" for i in range(60)] + BLANK_VALUES
    pools = [
        txn_ids,
        ACCOUNTS + BLANK_VALUES,
        SSNS + BLANK_VALUES,
        GENDERS,
        DATES,
        TIMES,
        DATES,
        AMOUNTS,
    ]
    pools += [RAW_MERCHANT_NAMES, CATEGORIES, MEMOS]
    rows = [[rng.choice(pool) for pool in pools] for _ in range(500)] + [
        [None] * 11,
        [""] * 11,
    ]
    for _ in range(60):
        datetime_fields = [
            rng.choice(DATES[:2]),
            rng.choice(TIMES),
            rng.choice(DATES[:6]),
        ]
        charge_fields = [rng.choice(AMOUNTS[:5]), MERCHANTS[0], "home", None]
        rows.append(
            [
                rng.choice(txn_ids),
                ACCOUNTS[0],
                SSNS[0],
                "F",
                *datetime_fields,
                *charge_fields,
            ]
        )
    for _ in range(500):
        duplicate = list(rng.choice(rows))
        mutated_index = rng.choice([3, 3, 3, 10, 7, None, None, None])
        if mutated_index is not None:
            duplicate[mutated_index] = rng.choice(pools[mutated_index])
        rows.append(duplicate)
    rows += [rows[510]] * 200
    return [(*row, rng.randint(1, 4), rng.choice(LANDING_TIMESTAMPS)) for row in rows]


def _generate_records(rng: random.Random) -> list[tuple]:
    account_numbers = (
        [f"{i:03d}" for i in range(90)] + ACCOUNTS + BLANK_VALUES + ["007"] * 30
    )
    ssns = [f"901-00-{i:04d}" for i in range(300)] + SSNS + BLANK_VALUES * 100
    birth_dates = [
        date(1980, 2, 29),
        date(1980, 2, 29),
        date(1900, 1, 2),
        date(1900, 1, 1),
        None,
    ]
    names = [
        "Ann Lee",
        " ANN  LEE",
        "Anne Lee",
        "Ánn Lée",
        "An Le",
        "Lee Ann",
        "A",
        "😀😀",
        *BLANK_VALUES,
    ]
    emails = [f"m{i}@x.example" for i in range(300)] + BLANK_VALUES * 100
    emails += [" M1@X.example ", "@", "a@b@c", "none", "É@x", "é@x", "a\n@b"]
    addresses = [
        None,
        (None, None, None),
        ('1 "A", Road', "", " "),
        ("2 B Road", "C", "01234"),
    ]
    prefs = [
        None,
        "",
        ";=;x",
        "a=1;b=2",
        "b=2;a=1",
        "a=0;b=2;a=1",
        "a=;ｚ=x=y;😀= 1",
        " a=1",
    ]
    limits = [None, *map(Decimal, ["0.50", "-2.50", "9999999999.49", "9999999999.50"])]
    rows = [
        (
            record_id,
            *[rng.choice(pool) for pool in (account_numbers, ssns, GENDERS)],
            rng.choice(
                birth_dates * 5
                + [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
            ),
            *[rng.choice(pool) for pool in (names, emails)],
            rng.choice([None, [], [None], ["", "+1 2"], ["+1 2", ""], ['"', "+1 3"]]),
            *[rng.choice(pool) for pool in (addresses, prefs, limits)],
            rng.choice([None, 0.0, -0.0, 0.1, float("nan"), float("inf"), 1e-300]),
            rng.choice([True, True, False, None]),
            rng.choice([None, b"", b"\x00\xff", b"x" * 100]),
            rng.choice(LANDING_TIMESTAMPS)
            + timedelta(days=rng.choice([0, 0, -1, -400])),
        )
        for record_id in rng.sample(range(1000), 300)
    ]
    return rows + rng.choices(rows, k=60)


def _generate_reissues(rng: random.Random) -> list[tuple]:
    edges = [(f"chain{i}", f"chain{i + 1}") for i in range(33)]
    edges += [(f"ring{i}", f"ring{(i + 1) % 8}") for i in range(8)]
    edges += [("into_ring", "ring3"), ("self", "self"), ("x", "y"), ("y", "x")]
    account_numbers = ACCOUNTS + BLANK_VALUES + [f"n{i}" for i in range(20)]
    edges += [
        (rng.choice(account_numbers), rng.choice([*account_numbers, *["pooled"] * 9]))
        for _ in range(50)
    ]
    rows = [
        (i, *edge, rng.choice(LANDING_TIMESTAMPS[:2])) for i, edge in enumerate(edges)
    ]
    return rows + rows[::5]


def _generate_statements(rng: random.Random) -> list[tuple]:
    numbers = [
        *AMOUNTS,
        "0",
        "-7",
        " 1 2 ",
        "$3,000",
        "999999999",
        "1000000000",
        "16777217.01",
    ]
    booleans = ["true", "FALSE", "tRuE"] * 20 + ["falſe"]
    pools = [
        ACCOUNTS,
        ["2024"] * 30 + ["x"],
        DATES,
        booleans,
        BLANK_VALUES,
        *[numbers] * 23,
    ]
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(100)] + [
        (None,) * 28
    ] * 2
