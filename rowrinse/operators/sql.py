"""DuckDB SQL equivalents of this package's queries."""

from rowrinse.sql_fragments import (
    GENDER_CODE,
    HAS_KEYS,
    TEXT_COLUMNS_SQL,
    cleanse_sql,
    sanitize_date_sql,
)

ROWS_WITH_KEYS = f"SELECT {TEXT_COLUMNS_SQL} FROM raw_transactions WHERE {HAS_KEYS}"

DISTINCT_ROWS = f"SELECT DISTINCT {TEXT_COLUMNS_SQL} FROM raw_transactions"

ENCODED_GENDER = f"""
    SELECT * EXCLUDE (tenant_id, landed_at) REPLACE ({GENDER_CODE} AS gender) FROM raw_transactions
"""

SANITIZED_DATES = f"""
    SELECT * EXCLUDE (tenant_id, landed_at)
        REPLACE ({sanitize_date_sql("trans_date")} AS trans_date, {sanitize_date_sql("dob")} AS dob)
    FROM raw_transactions
"""

CLEANSED_TRANSACTIONS = cleanse_sql()

CLEANSED_RECORDS = f"""
    SELECT * REPLACE ({GENDER_CODE} AS gender)
    FROM (SELECT DISTINCT * FROM account_records WHERE {HAS_KEYS})
"""
