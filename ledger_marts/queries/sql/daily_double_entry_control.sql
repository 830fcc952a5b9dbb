WITH marked AS (
    SELECT posting_date, debit_account_id IN (SELECT account_id FROM accounts) AS debit_booked,
           credit_account_id IN (SELECT account_id FROM accounts) AS credit_booked,
           IF(debit_account_id IS NULL OR credit_account_id IS NULL, NULL, amount) AS amount
    FROM ft_posting_f
),
days AS (
    SELECT on_date, count(posting_date) AS postings,
           count(posting_date) - count(amount) AS incomplete, coalesce(sum(amount), 0) AS total,
           coalesce(sum(amount) FILTER (WHERE debit_booked), 0) AS booked_debit,
           coalesce(sum(amount) FILTER (WHERE credit_booked), 0) AS booked_credit
    FROM quarter_days LEFT JOIN marked ON posting_date = on_date GROUP BY ALL
)
SELECT *, booked_debit - booked_credit AS imbalance,
       sum(booked_debit - booked_credit) OVER (ORDER BY on_date) AS cumulative_imbalance
FROM days
