"""DuckDB reference SQL for this package's queries.

DuckDB counts edit distance in bytes, so merchant matching is tested against plain Python instead.
"""

from rowrinse.sql_fragments import TEXT_COLUMNS_SQL, to_ascii_digits, filled

# Maps each date format's regex to a replacement that orders its groups as year-month-day.
_DATE_FORMAT_PATTERNS = {
    r"(\d{4})-(\d\d?)-(\d\d?)": r"\1-\2-\3",
    r"(\d{4})/(\d\d?)/(\d\d?)": r"\1-\2-\3",
    r"(\d\d?)/(\d\d?)/(\d{4})": r"\3-\1-\2",
    r"(\d\d?)\.(\d\d?)\.(\d{4})": r"\3-\2-\1",
    r"(\d{4})(\d\d)(\d\d)": r"\1-\2-\3",
}


def _repair_date_sql(name: str) -> str:
    trimmed_expr = f"trim({to_ascii_digits(name)}, ' ' || chr(9) || chr(10) || chr(13))"
    when_clauses = " ".join(
        f"WHEN regexp_full_match({name}_text, '{pattern}') "
        f"THEN try_cast(regexp_replace({name}_text, '{pattern}', '{replacement}') AS DATE)"
        for pattern, replacement in _DATE_FORMAT_PATTERNS.items()
    )
    return rf"""
        regexp_replace({trimmed_expr}, ' \d\d:\d\d:\d\d$', '') AS {name}_text,
        CASE {when_clauses} END AS {name}_read,
        CASE WHEN year({name}_read) BETWEEN 1900 AND 2099 THEN {name}_read END AS {name}_day
    """


def _date_with_status_sql(name: str) -> str:
    return f"""
        {name}_day AS {name},
        CASE
            WHEN coalesce(t.{name}, '') = '' THEN 'missing'
            WHEN {name}_day IS NULL THEN 'invalid'
            WHEN t.{name} = {name}_day::VARCHAR THEN 'valid'
            ELSE 'repaired'
        END AS {name}_status
    """


REPAIRED_DATES = f"""
    SELECT txn_id, {_date_with_status_sql("trans_date")}, {_date_with_status_sql("dob")}
    FROM (SELECT *, {_repair_date_sql("trans_date")}, {_repair_date_sql("dob")} FROM raw_transactions) t
"""

RECOVERED_SSNS = rf"""
    WITH combinations AS (
        SELECT DISTINCT {TEXT_COLUMNS_SQL} FROM raw_transactions WHERE {filled("acct_num")}
    ), votes AS (
        SELECT acct_num, ssn, count(*) AS n, sum(n) OVER (PARTITION BY acct_num) AS n_votes
        FROM combinations
        WHERE regexp_full_match(ssn, '\d\d\d-\d\d-\d\d\d\d') AND ssn <> '000-00-0000'
        GROUP BY 1, 2
    ), agreed AS (
        SELECT acct_num, max(ssn) FILTER (2 * n > n_votes) AS recovered_ssn, max(n_votes) AS n_votes
        FROM votes GROUP BY 1
    )
    SELECT {TEXT_COLUMNS_SQL}, recovered_ssn, coalesce(n_votes, 0)::BIGINT AS n_votes
    FROM combinations LEFT JOIN agreed USING (acct_num) WHERE NOT {filled("ssn")}
"""
