SELECT CAST(grouping(period_start, ledger_account, currency_id) AS INTEGER) AS rolled_up,
       period_start, ledger_account, currency_id, sum(debit) AS debit, sum(credit) AS credit,
       count(*) AS legs, count(DISTINCT account_id) AS accounts
FROM (SELECT *, CAST(date_trunc('month', posting_date) AS DATE) AS period_start FROM legs)
LEFT JOIN md_account_d USING (account_id)
GROUP BY CUBE (period_start, ledger_account, currency_id) HAVING count(*) > 0
