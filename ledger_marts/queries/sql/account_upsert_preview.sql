WITH winners AS (
    SELECT *, count(DISTINCT seq) OVER (PARTITION BY account_id) AS records FROM good_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
),
compared AS (
    SELECT w.account_id, records, seq, a.account_id IS NULL AS is_new, concat_ws(',',
        IF(w.account_name IS DISTINCT FROM a.account_name, 'account_name', NULL),
        IF(w.ledger_account IS DISTINCT FROM a.ledger_account, 'ledger_account', NULL),
        IF(w.side IS DISTINCT FROM a.side, 'side', NULL),
        IF(w.currency_id IS DISTINCT FROM a.currency_id, 'currency_id', NULL)) AS changed
    FROM winners w LEFT JOIN md_account_d a ON a.account_id = w.account_id
)
SELECT account_id, records, seq AS winning_seq,
       CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged'
            ELSE 'update' END AS action,
       IF(action = 'update', changed, NULL) AS changed_columns
FROM compared
