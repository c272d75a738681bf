"""DuckDB reference SQL for the expected results of this package's queries."""

from rowrinse.sql_fragments import to_ascii_digits, sanitize_date_sql

BIRTH_YEARS = f"""
    SELECT * REPLACE (
        trim(acct_num, ' ') AS acct_num,
        trim(ssn, ' ') AS ssn,
        {sanitize_date_sql("trim(trans_date, ' ')")} AS trans_date,
        left({to_ascii_digits("dob")}, 4)::INTEGER AS dob
    )
    FROM (SELECT * REPLACE ({sanitize_date_sql("dob")} AS dob) FROM raw_transactions)
"""

CHECKED_ACCOUNT_NUMBERS = """
    WITH bare AS (
        SELECT *, regexp_replace(coalesce(acct_num, ''), '[^0-9]', '', 'g') AS digits,
            [lpad(digits, 12, '0')[i]::INTEGER * (1 + i % 2) FOR i IN range(1, 13)] AS weighted
        FROM raw_transactions
    )
    SELECT * EXCLUDE (digits, weighted) REPLACE (
        CASE
            WHEN digits = '' THEN 'MISSING'
            WHEN length(digits) > 12 THEN 'INVALID'
            WHEN list_sum([w // 10 + w % 10 FOR w IN weighted]) % 10 <> 0 THEN 'INVALID'
            ELSE lpad(digits, 12, '0')
        END AS acct_num
    )
    FROM bare
"""

SCALAR_TYPED_RECORDS = """
    SELECT record_id, NULL::VARCHAR AS ssn, gender = 'F' AS gender,
        timezone('UTC', dob::TIMESTAMP) AS dob, length(full_name)::DOUBLE AS full_name,
        encode(email) AS email, len(phones)::INTEGER AS phones,
        try_cast(round(credit_limit) AS DECIMAL(10, 0)) AS credit_limit,
        risk_score::FLOAT AS risk_score,
        CASE is_active WHEN true THEN 'Y' WHEN false THEN 'N' END AS is_active,
        updated_at::DATE AS updated_at
    FROM account_records
"""

_RECORDS_WITH_SETTINGS = """
    WITH items AS (
        SELECT prefs, unnest(string_split(prefs, ';')) AS item,
            generate_subscripts(string_split(prefs, ';'), 1) AS place
        FROM (SELECT DISTINCT prefs FROM account_records)
    ), last_values AS (
        SELECT prefs, split_part(item, '=', 1) AS key,
            arg_max(substr(item, strpos(item, '=') + 1), place) AS value
        FROM items WHERE strpos(item, '=') > 1 GROUP BY ALL
    ), maps AS (
        SELECT prefs, list({'key': key, 'value': value} ORDER BY key) AS entries
        FROM last_values GROUP BY prefs
    )
    SELECT *, CASE WHEN prefs IS NOT NULL THEN coalesce(entries, []) END AS settings
    FROM account_records LEFT JOIN maps USING (prefs)
"""

NESTED_TYPED_RECORDS = f"""
    SELECT record_id,
        [part FOR part IN string_split(full_name, ' ') IF part <> ''] AS full_name,
        CASE WHEN contains(email, '@')
            THEN regexp_extract(email, '(?s)^(.*)@([^@]*)$', ['mailbox', 'host'])
        END AS email,
        settings AS prefs
    FROM ({_RECORDS_WITH_SETTINGS})
"""

DISTINCT_SETTINGS = (
    f"SELECT DISTINCT acct_num, settings AS prefs FROM ({_RECORDS_WITH_SETTINGS})"
)
