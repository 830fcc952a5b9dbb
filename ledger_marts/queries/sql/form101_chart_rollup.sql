WITH RECURSIVE beneath(top, member) AS (
    SELECT ledger_account, ledger_account FROM md_ledger_d
    UNION
    SELECT top, ledger_account FROM beneath JOIN md_ledger_d ON parent_account = member
)
SELECT top AS ledger_account, count(account_id) AS accounts,
       coalesce(sum(debit), 0) AS debit, coalesce(sum(credit), 0) AS credit,
       coalesce(sum(closing) FILTER (WHERE side = 'A'), 0) AS closing_assets,
       coalesce(sum(closing) FILTER (WHERE side = 'L'), 0) AS closing_liabilities
FROM beneath
LEFT JOIN account_months m ON m.ledger_account = member AND period_start = DATE '2024-03-01'
GROUP BY top
