"""Shared DuckDB SQL fragments for the reference queries in each package's ``sql`` module.

The queries implement the rules independently, and the tests compare their output with the Spark
results. They read each table through a view of the same name. Nothing here runs in production.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from rowrinse.functions.dates import foreign_digits
from rowrinse.tables import TEXT_COLUMNS


def filled(expr: str) -> str:
    return f"coalesce(trim({expr}, ' ') <> '', false)"


def empty_to_null(columns: Iterable[str]) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


def lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def upper_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def to_ascii_digits(expr: str) -> str:
    translated = "translate({}, '{}', '{}')".format(expr, *foreign_digits())
    return (
        f"CASE WHEN strlen({expr}) = length({expr}) THEN {expr} ELSE {translated} END"
    )


def is_well_formed_date(expr: str) -> str:
    pattern = r"[0-9]{4}-(0[0-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\n?"
    return f"coalesce(regexp_full_match({to_ascii_digits(expr)}, '{pattern}'), false)"


def sanitize_date_sql(expr: str) -> str:
    return f"CASE WHEN {is_well_formed_date(expr)} THEN {expr} ELSE '0000-00-00' END"


def parse_strict_date(expr: str) -> str:
    pattern = "(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DATE) END"


def parse_strict_amount(expr: str) -> str:
    is_plain_decimal = f"regexp_full_match({expr}, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?')"
    return f"CASE WHEN {is_plain_decimal} THEN try_cast({expr} AS DECIMAL(12, 2)) END"


def parse_strict_time(expr: str) -> str:
    pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIME) END"


def names_where(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL]"


def filter_and_deduplicate_sql(
    source: str = "raw_transactions", where: str = "true"
) -> str:
    return f"(SELECT DISTINCT {TEXT_COLUMNS_SQL} FROM {source} WHERE {HAS_KEYS} AND {where})"


def cleanse_sql(source: str = "raw_transactions", where: str = "true") -> str:
    return f"SELECT * REPLACE ({GENDER_CODE} AS gender) FROM {filter_and_deduplicate_sql(source, where)}"


TEXT_COLUMNS_SQL = ", ".join(TEXT_COLUMNS)
HAS_KEYS = f"({filled('acct_num')} AND {filled('ssn')})"
GENDER_CODE = "CASE WHEN gender = 'F' THEN 1 ELSE 0 END"
TRANS_MONTH = (
    f"coalesce(strftime({parse_strict_date('trans_date')}, '%Y-%m'), 'unknown')"
)
IS_LATEST_ACCOUNT_RECORD = """
    row_number() OVER (PARTITION BY acct_num ORDER BY updated_at DESC, record_id DESC) = 1
"""
