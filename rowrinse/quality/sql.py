"""DuckDB reference SQL for this package's exact queries."""

from rowrinse.sql_fragments import (
    GENDER_CODE,
    HAS_KEYS,
    TEXT_COLUMNS_SQL,
    to_ascii_digits,
    cleanse_sql,
    filled,
    names_where,
    is_well_formed_date,
    sanitize_date_sql,
    parse_strict_amount,
    parse_strict_date,
    parse_strict_time,
    upper_ascii,
    filter_and_deduplicate_sql,
)
from rowrinse.tables import TEXT_COLUMNS

ROW_OUTCOMES = f"""
    SELECT {TEXT_COLUMNS_SQL},
        CASE
            WHEN NOT {filled("acct_num")} AND NOT {filled("ssn")} THEN 'blank_both'
            WHEN NOT {filled("acct_num")} THEN 'blank_acct_num'
            WHEN NOT {filled("ssn")} THEN 'blank_ssn'
            WHEN row_number() OVER (PARTITION BY {TEXT_COLUMNS_SQL}) > 1 THEN 'duplicate'
            ELSE 'kept'
        END AS outcome,
        CASE WHEN outcome = 'kept' THEN {GENDER_CODE} END AS gender_code
    FROM raw_transactions
"""

RESULTS_OR_FAILURES = f"""
    WITH parsed AS (
        SELECT txn_id, amt, trans_time, {parse_strict_amount("amt")} AS amount,
            epoch({parse_strict_time("trans_time")}) AS seconds,
            CASE WHEN amount IS NULL THEN 'amt' WHEN seconds IS NULL THEN 'trans_time' END AS failed
        FROM raw_transactions
    )
    SELECT txn_id, CASE WHEN failed IS NULL THEN amount::DOUBLE END AS amt,
        CASE WHEN failed IS NULL THEN seconds::INTEGER END AS trans_time, failed AS failed_column,
        CASE failed WHEN 'amt' THEN parsed.amt WHEN 'trans_time' THEN parsed.trans_time END
            AS failed_value
    FROM parsed
"""

RECONCILIATION = f"""
    WITH measured AS (
        SELECT {parse_strict_amount("amt")} AS amount, outcome,
            unnest(['extracted', CASE outcome
                WHEN 'kept' THEN 'published' WHEN 'duplicate' THEN 'duplicate' ELSE 'blank_key'
            END]) AS item
        FROM ({ROW_OUTCOMES})
    )
    SELECT item, count(outcome) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amt_total,
        count(outcome) - count(amount) AS n_bad_amt
    FROM unnest(['extracted', 'blank_key', 'duplicate', 'published']) AS items (item)
    LEFT JOIN measured USING (item)
    GROUP BY item
"""

GATE_VERDICTS = f"""
    SELECT tenant_id, landed_at::DATE AS landed_day, count(*) AS n_rows,
        count(*) FILTER (NOT {HAS_KEYS}) AS n_blank, 5 * n_blank <= n_rows AS passed,
        CASE WHEN passed THEN count(DISTINCT [{TEXT_COLUMNS_SQL}]) FILTER ({HAS_KEYS}) ELSE 0 END
            AS n_published
    FROM raw_transactions GROUP BY 1, 2
"""


def _entry_effect_sql(
    entry_no: int, feature: str, before_expr: str, after_expr: str
) -> str:
    return f"""
        SELECT {entry_no} AS entry_no, '{feature}' AS feature, false AS skipped,
            count(*) FILTER (old IS DISTINCT FROM new) AS n_changed,
            count(DISTINCT old) AS distinct_before, count(DISTINCT new) AS distinct_after
        FROM (SELECT {before_expr} AS old, {after_expr} AS new FROM raw_transactions)
    """


ENTRY_EFFECTS = " UNION ALL ".join(
    [
        _entry_effect_sql(1, "gender", "gender", "trim(old, ' ')"),
        _entry_effect_sql(1, "trans_date", "trans_date", "trim(old, ' ')"),
        _entry_effect_sql(1, "dob", "dob", "trim(old, ' ')"),
        _entry_effect_sql(2, "gender", "trim(gender, ' ')", upper_ascii("old")),
        _entry_effect_sql(2, "category", "category", upper_ascii("old")),
        _entry_effect_sql(
            3, "trans_date", "trim(trans_date, ' ')", sanitize_date_sql("old")
        ),
        _entry_effect_sql(3, "dob", "trim(dob, ' ')", sanitize_date_sql("old")),
        "SELECT 3, 'due_date', true, 0, 0, 0",
    ]
)

DATE_VERDICTS = rf"""
    SELECT tenant_id, column_name,
        CASE
            WHEN coalesce(value, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match({to_ascii_digits("value")}, '\d{{4}}-\d\d-\d\d\n?')
                THEN 'bad_shape'
            WHEN NOT {is_well_formed_date("value")} THEN 'out_of_range'
            WHEN strlen(value) > 10 THEN 'kept_odd_text'
            WHEN try_cast(value AS DATE) >= DATE '0001-01-01' THEN 'kept_valid'
            ELSE 'kept_impossible'
        END AS verdict,
        count(*) AS n_rows,
        n_rows / sum(n_rows) OVER (PARTITION BY tenant_id, column_name) AS row_share
    FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (trans_date, dob))
    GROUP BY 1, 2, 3
"""

GENDER_SPELLINGS = f"""
    SELECT gender, gender_code, count(*) AS n_rows, count(DISTINCT acct_num) AS n_accounts,
        count(*) FILTER (n_identical > 1) AS n_twinned
    FROM (
        SELECT *, {GENDER_CODE} AS gender_code,
            count(*) OVER (PARTITION BY {TEXT_COLUMNS_SQL.replace("gender", "gender_code")}) AS n_identical
        FROM {filter_and_deduplicate_sql()}
    )
    GROUP BY ALL
"""

CONFLICTING_VERSIONS = f"""
    SELECT txn_id, count(*) AS n_versions,
        {names_where({name: f"count(DISTINCT [{name}]) > 1" for name in TEXT_COLUMNS})} AS differing
    FROM {filter_and_deduplicate_sql(where=filled("txn_id"))}
    GROUP BY txn_id HAVING count(*) > 1
"""

ACCOUNT_KEY_STATUS = f"""
    SELECT acct_num, count(*) AS n_rows, count(DISTINCT ssn) AS n_ssns,
        count(*) FILTER (NOT is_matched) AS n_unmatched,
        CASE
            WHEN NOT bool_or(is_known) THEN 'unknown_account'
            WHEN n_unmatched > 0 THEN 'ssn_mismatch'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT *, EXISTS (FROM account_records r WHERE r.acct_num = t.acct_num) AS is_known,
            EXISTS (FROM account_records r WHERE r.acct_num = t.acct_num AND r.ssn = t.ssn)
                AS is_matched
        FROM {filter_and_deduplicate_sql()} t
    )
    GROUP BY acct_num
"""

ARRIVAL_LAGS = f"""
    SELECT tenant_id, landed_month, count(*) AS n_records, count(*) FILTER (lag < 0) AS n_future,
        count(*) FILTER (lag > 7) AS n_late,
        list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
    FROM (
        SELECT tenant_id, strftime(min(landed_at), '%Y-%m') AS landed_month,
            (min(landed_at)::DATE - {parse_strict_date("trans_date")})::INTEGER AS lag
        FROM raw_transactions GROUP BY tenant_id, {TEXT_COLUMNS_SQL}
    )
    WHERE lag IS NOT NULL GROUP BY 1, 2
"""

DOUBLE_CHARGES = f"""
    WITH charges AS (
        SELECT DISTINCT txn_id, acct_num, merchant, {parse_strict_amount("amt")} AS amt,
            {parse_strict_date("trans_date")} + {parse_strict_time("trans_time")} AS trans_ts
        FROM raw_transactions
        WHERE {filled("txn_id")} AND {filled("acct_num")} AND {filled("merchant")}
    )
    SELECT *, lag(txn_id) OVER alike AS prev_txn_id,
        date_diff('second', lag(trans_ts) OVER alike, trans_ts)::INTEGER AS gap_seconds
    FROM charges WHERE amt IS NOT NULL AND trans_ts IS NOT NULL
    WINDOW alike AS (PARTITION BY acct_num, merchant, amt ORDER BY trans_ts, txn_id)
    QUALIFY prev_txn_id <> txn_id AND gap_seconds <= 120
"""

COLUMN_PROFILES = f"""
    WITH stages AS (
        SELECT 'extracted' AS stage, {TEXT_COLUMNS_SQL} FROM raw_transactions
        UNION ALL SELECT 'transformed', * REPLACE (gender::VARCHAR AS gender) FROM ({cleanse_sql()})
    ), cells AS (
        SELECT *, count(value) OVER (PARTITION BY stage, column_name, value) AS n
        FROM stages UNPIVOT INCLUDE NULLS (value FOR column_name IN ({TEXT_COLUMNS_SQL}))
    ), wanted AS (
        SELECT stage, unnest({list(TEXT_COLUMNS)}) AS column_name
        FROM unnest(['extracted', 'transformed']) AS names (stage)
    )
    SELECT stage, column_name, count(n) AS n_rows, count(n) - count(value) AS n_null,
        count(value) FILTER (NOT {filled("value")}) AS n_blank, count(DISTINCT value) AS n_distinct,
        min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
        first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
    FROM wanted LEFT JOIN cells USING (stage, column_name)
    GROUP BY 1, 2
"""

VALUE_FORMATS = """
    SELECT column_name,
        value.regexp_replace('[^ -~]', '?', 'g').regexp_replace('[A-Za-z]', 'A', 'g')
            .regexp_replace('[0-9]', '9', 'g') AS shape,
        count(*) AS n_rows, count(DISTINCT tenant_id) AS n_tenants, min(landed_at) AS first_landed,
        n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS row_share
    FROM raw_transactions
        UNPIVOT (value FOR column_name IN (acct_num, ssn, trans_date, trans_time, dob, amt))
    GROUP BY 1, 2
"""

SUGGESTED_TYPES = f"""
    SELECT column_name, count(*) FILTER ({filled("value")}) AS n_values,
        count(*) FILTER ({upper_ascii("value")} IN ('TRUE', 'FALSE')) AS n_boolean,
        count(*) FILTER (regexp_full_match(value, '-?(0|[1-9][0-9]{{0,8}})')) AS n_int,
        count(*) FILTER (regexp_full_match(value, '-?(0|[1-9][0-9]{{0,8}})([.][0-9]+)?'))
            AS n_double,
        count({parse_strict_date("value")}) AS n_date,
        CASE
            WHEN n_values = 0 THEN 'string'
            WHEN n_boolean >= 0.95 * n_values THEN 'boolean'
            WHEN n_int >= 0.95 * n_values THEN 'int'
            WHEN n_double >= 0.95 * n_values THEN 'double'
            WHEN n_date >= 0.95 * n_values THEN 'date'
            ELSE 'string'
        END AS return_type
    FROM (SELECT column_name FROM (DESCRIBE statement_uploads))
    LEFT JOIN (UNPIVOT statement_uploads ON COLUMNS(*) INTO NAME column_name VALUE value)
        USING (column_name)
    GROUP BY column_name
"""
