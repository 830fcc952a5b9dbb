WITH orphans AS (
    SELECT 'ft_posting_f.debit_account_id' AS source_column,
           CAST(debit_account_id AS VARCHAR) AS missing_value, posting_date AS on_date
    FROM ft_posting_f ANTI JOIN md_account_d ON account_id = debit_account_id
    UNION ALL
    SELECT 'ft_posting_f.credit_account_id', CAST(credit_account_id AS VARCHAR), posting_date
    FROM ft_posting_f ANTI JOIN md_account_d ON account_id = credit_account_id
    UNION ALL
    SELECT 'ft_balance_f.account_id', CAST(account_id AS VARCHAR), on_date
    FROM ft_balance_f ANTI JOIN md_account_d USING (account_id)
    UNION ALL
    SELECT 'md_account_d.currency_id', CAST(currency_id AS VARCHAR), NULL
    FROM md_account_d ANTI JOIN md_currency_d USING (currency_id)
    UNION ALL
    SELECT 'md_account_d.ledger_account', ledger_account, NULL
    FROM md_account_d ANTI JOIN md_ledger_d USING (ledger_account)
)
SELECT source_column, missing_value, count(*) AS row_count,
       min(on_date) AS first_date, max(on_date) AS last_date
FROM orphans GROUP BY ALL
