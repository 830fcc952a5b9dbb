SELECT CAST(date_trunc('month', posting_date) AS DATE) AS period_start,
       d.ledger_account AS debit_ledger, c.ledger_account AS credit_ledger,
       count(*) AS postings, sum(amount) AS amount, sum(least(amount, 0)) AS reversed_amount
FROM counted
LEFT JOIN md_account_d d ON d.account_id = debit_account_id
LEFT JOIN md_account_d c ON c.account_id = credit_account_id
GROUP BY ALL
