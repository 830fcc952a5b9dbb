WITH debits AS (
    SELECT debit_account_id AS account_id, posting_date AS on_date, sum(amount) AS debit
    FROM counted GROUP BY ALL
)
SELECT d.account_id, d.on_date, d.debit, CAST(count(*) AS INTEGER) AS prior_days,
       sum(p.debit) AS prior_debit, max(p.debit) AS prior_peak
FROM debits d
JOIN debits p ON p.account_id = d.account_id AND p.on_date BETWEEN d.on_date - 28 AND d.on_date - 1
GROUP BY d.account_id, d.on_date, d.debit
HAVING prior_days >= 5 AND prior_debit > 0 AND d.debit > prior_debit
