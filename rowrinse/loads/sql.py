"""DuckDB reference SQL for this package's queries, computing each result from the full dataset."""

from rowrinse.sql_fragments import (
    GENDER_CODE,
    HAS_KEYS,
    IS_LATEST_ACCOUNT_RECORD,
    TEXT_COLUMNS_SQL,
    TRANS_MONTH,
    cleanse_sql,
    filled,
    names_where,
)
from rowrinse.tables import TEXT_COLUMNS

_RUN_FILTERS = {
    "093024_235959": "landed_at <= '2024-09-30 23:59:59'",
    "010125_000000": "landed_at <= '2025-01-01 00:00:00'",
    "043025_130509": "landed_at <= '2025-04-30 13:05:09'",
}

SNAPSHOT_CONTENTS = " UNION ALL ".join(f"""
        SELECT '{run_stamp}' AS run_stamp, count(*) AS n_rows, count(DISTINCT acct_num) AS n_accounts,
            count(*) FILTER (gender = 1) AS n_female
        FROM ({cleanse_sql(where=predicate)})
    """ for run_stamp, predicate in _RUN_FILTERS.items())

_FIRST_LANDINGS = f"""(
    SELECT {TEXT_COLUMNS_SQL}, min(landed_at) AS landed_at FROM raw_transactions WHERE {HAS_KEYS} GROUP BY ALL
)"""

ROWS_WITH_LOAD_NUMBER = f"""
    SELECT * EXCLUDE (landed_at) REPLACE ({GENDER_CODE} AS gender),
        CASE WHEN landed_at < '2024-11-01' THEN 1 WHEN landed_at < '2025-03-01' THEN 2 ELSE 3 END
            AS load_no
    FROM {_FIRST_LANDINGS}
"""

_VERSION_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("landed_at", *TEXT_COLUMNS, "tenant_id")
)

LATEST_TRANSACTIONS = f"""
    SELECT * REPLACE ({GENDER_CODE} AS gender) FROM (
        FROM raw_transactions WHERE {HAS_KEYS} AND {filled("txn_id")}
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {_VERSION_ORDER_DESC}) = 1
    )
"""

BACKFILLED_MONTHS = f"""
    SELECT {TRANS_MONTH} AS trans_month, count(*) FILTER (landed_at < '2025-04-01') AS rows_before,
        count(*) AS rows_after, rows_after > rows_before AS rewritten
    FROM {_FIRST_LANDINGS} GROUP BY 1
"""


def _open_accounts_sql(as_of_date: str) -> str:
    return f"""(
        FROM account_records WHERE {filled("acct_num")} AND updated_at < '{as_of_date}'
        QUALIFY {IS_LATEST_ACCOUNT_RECORD} AND is_active IS NOT false
    )"""


_COMPARED_COLUMNS = """
    ssn gender dob full_name email phones address prefs credit_limit risk_score is_active card_token
""".split()
_CHANGED_COLUMNS_SQL = names_where(
    {name: f"a.{name} IS DISTINCT FROM b.{name}" for name in _COMPARED_COLUMNS}
)

ACCOUNT_CHANGES = f"""
    SELECT acct_num,
        CASE
            WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        CASE WHEN change_type = 'changed' THEN {_CHANGED_COLUMNS_SQL} ELSE [] END AS changed_columns,
        a.record_id AS old_record_id, b.record_id AS new_record_id
    FROM {_open_accounts_sql("2024-11-01")} a
    FULL JOIN {_open_accounts_sql("2025-05-01")} b USING (acct_num)
    WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""

ACCOUNT_PERIODS = f"""
    WITH versions AS (
        FROM account_records WHERE {filled("acct_num")}
        QUALIFY row_number() OVER (PARTITION BY acct_num, updated_at ORDER BY record_id DESC) = 1
    ), openers AS (
        FROM versions WINDOW w AS (PARTITION BY acct_num ORDER BY updated_at)
        QUALIFY row_number() OVER w = 1
            OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w
            OR is_active IS DISTINCT FROM lag(is_active) OVER w
    )
    SELECT acct_num, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY acct_num ORDER BY updated_at) AS valid_to,
        credit_limit, is_active, valid_to IS NULL AS is_current
    FROM openers
"""
