WITH versions AS (
    SELECT * FROM good_accounts
    UNION ALL BY NAME
    SELECT *, DATE '2024-01-01' AS file_date FROM md_account_d
),
states AS (
    SELECT d.account_id, d.day,
           last({'account_name': account_name, 'ledger_account': ledger_account, 'side': side,
                 'currency_id': currency_id} ORDER BY seq NULLS FIRST) AS state
    FROM (SELECT DISTINCT account_id, greatest(file_date, DATE '2024-01-01') AS day FROM versions) d
    JOIN versions v ON v.account_id = d.account_id AND v.file_date <= d.day
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY day)
)
SELECT account_id, state.*, day AS valid_from,
       lead(day) OVER (PARTITION BY account_id ORDER BY day) - 1 AS valid_to
FROM changes
