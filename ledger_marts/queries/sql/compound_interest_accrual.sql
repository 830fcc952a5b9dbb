WITH RECURSIVE accrual(account_id, on_date, balance, earlier, accrued) AS (
    SELECT account_id, DATE '2023-12-31', CAST(0 AS DECIMAL(28, 2)), CAST(0 AS DECIMAL(28, 2)),
           CAST(0 AS DECIMAL(28, 2))
    FROM customers
    UNION ALL
    SELECT d.account_id, d.on_date, d.balance, a.accrued,
           a.accrued + round(greatest(d.balance + a.accrued, 0) * 0.0002, 2)
    FROM accrual a JOIN account_days d ON d.account_id = a.account_id AND d.on_date = a.on_date + 1
)
SELECT account_id, CAST(date_trunc('month', on_date) AS DATE) AS period_start,
       sum(accrued - earlier) AS interest,
       last(balance + accrued ORDER BY on_date) AS closing_with_interest
FROM accrual WHERE on_date >= DATE '2024-01-01' GROUP BY ALL
