"""DuckDB SQL reference implementations of this package's exact queries.

DuckDB measures edit distance in bytes, so fuzzy name matching is tested against plain Python instead.
"""

from rowrinse.sql_fragments import filled, lower_ascii

_RECORDS_WITH_NORMALIZED_SSN = r"""(
    SELECT *, translate(ssn, '- ', '') AS bare,
        CASE WHEN regexp_full_match(bare, '\d{9}') AND bare <> '000000000'
            THEN concat_ws('-', bare[1:3], bare[4:5], bare[6:9])
        END AS number
    FROM account_records
)"""


def _latest(name: str, condition: str) -> str:
    return f"first({name} ORDER BY updated_at DESC, record_id DESC) FILTER ({condition}) AS {name}"


GOLDEN_RECORDS = f"""
    SELECT number AS ssn, count(DISTINCT record_id) AS n_records,
        count(DISTINCT acct_num) FILTER ({filled("acct_num")}) AS n_accounts,
        {_latest("full_name", filled("full_name"))},
        {_latest("gender", "gender IN ('F', 'M')")},
        {_latest("dob", "dob > '1900-01-01'")},
        {_latest("email", "contains(email, '@')")},
        {_latest("address", filled("address.postcode"))}
    FROM {_RECORDS_WITH_NORMALIZED_SSN} WHERE number IS NOT NULL GROUP BY number
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE claims AS (
        SELECT DISTINCT acct_num,
            unnest([number, if(contains(email, '@'), {lower_ascii("trim(email, ' ')")}, NULL)])
                AS value
        FROM {_RECORDS_WITH_NORMALIZED_SSN} WHERE {filled("acct_num")}
    ), links AS (
        SELECT DISTINCT a.acct_num AS near, b.acct_num AS far
        FROM claims a JOIN claims b USING (value)
    ), reach (acct_num, member) AS (
        SELECT acct_num, acct_num FROM claims
        UNION SELECT acct_num, far FROM reach JOIN links ON member = near
    )
    SELECT acct_num, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size
    FROM reach GROUP BY acct_num
"""

CURRENT_NUMBERS = f"""
    WITH RECURSIVE successors AS (
        SELECT old_acct_num AS old,
            first(new_acct_num ORDER BY reissued_at DESC, reissue_id DESC) AS new
        FROM account_reissues
        WHERE {filled("old_acct_num")} AND {filled("new_acct_num")} AND old_acct_num <> new_acct_num
        GROUP BY 1
    ), walks (start, number, visited) AS (
        SELECT old, new, [old] FROM successors
        UNION ALL
        SELECT start, new, list_append(visited, number) FROM walks JOIN successors ON number = old
        WHERE NOT list_contains(visited, number)
    ), ends AS (
        FROM walks ANTI JOIN successors ON number = old
    )
    SELECT old AS old_acct_num, number AS current_acct_num, len(visited)::INTEGER AS hops,
        number IS NULL AS in_cycle,
        (SELECT count(*) FROM raw_transactions WHERE acct_num = old) AS n_txn_rows
    FROM successors LEFT JOIN ends ON start = old
"""
