"""DuckDB reference SQL for the export queries that have exact expected results."""

from rowrinse.sql_fragments import (
    TRANS_MONTH,
    cleanse_sql,
    filled,
    names_where,
    parse_strict_amount,
    parse_strict_date,
)

_CAST_EXPRESSIONS = {
    "trans_date": parse_strict_date("trans_date"),
    "dob": parse_strict_date("dob"),
    "amt": parse_strict_amount("amt"),
}
_CAST_FAILURE_CONDITIONS = {
    name: f"{name} IS NOT NULL AND {expr} IS NULL"
    for name, expr in _CAST_EXPRESSIONS.items()
}

TYPED_TRANSACTIONS = f"""
    SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items())}),
        {names_where(_CAST_FAILURE_CONDITIONS)} AS bad_columns, {TRANS_MONTH} AS trans_month
    FROM ({cleanse_sql()})
"""

PSEUDONYMOUS_TRANSACTIONS = f"""
    SELECT txn_id, sha256('trial-secret:' || acct_num) AS acct_token,
        CASE WHEN length(digits) = 9 THEN 'XXX-XX-' || right(digits, 4) END AS ssn_masked,
        gender, year({parse_strict_date("dob")})::INTEGER AS birth_year, trans_date, amt, category
    FROM (SELECT *, regexp_replace(ssn, '[^0-9]', '', 'g') AS digits FROM ({cleanse_sql()}))
"""

SPENDING_SUMMARY = f"""
    SELECT trans_month, gender,
        CASE WHEN dob <= trans_date
            THEN (strftime(trans_date, '%Y%m%d')::INTEGER - strftime(dob, '%Y%m%d')::INTEGER)
                // 100000 * 10
            ELSE -1
        END AS age_band,
        count(*) AS n_rows, count(DISTINCT acct_num) AS n_accounts,
        coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total
    FROM ({TYPED_TRANSACTIONS}) GROUP BY 1, 2, 3
"""


def _build_code_table_sql(col_name: str) -> str:
    return f"""(
        SELECT {col_name},
            row_number() OVER (ORDER BY n_early DESC, if(n_early = 0, n, 0) DESC, {col_name}) AS code
        FROM (
            SELECT {col_name}, count(*) FILTER (landed_at < '2025-01-01') AS n_early, count(*) AS n
            FROM raw_transactions WHERE {filled(col_name)} GROUP BY 1
        )
    )"""


CODED_TRANSACTIONS = f"""
    SELECT txn_id, category, coalesce(categories.code, 0)::INTEGER AS category_code,
        merchant, coalesce(shops.code, 0)::INTEGER AS merchant_code
    FROM raw_transactions
    LEFT JOIN {_build_code_table_sql("category")} categories USING (category)
    LEFT JOIN {_build_code_table_sql("merchant")} shops USING (merchant)
"""
