WITH months AS (
    SELECT period_start, account_id, CAST(sum(balance) * 100 AS HUGEINT) AS cents, count(*) AS days,
           min(balance) AS low_balance, max(balance) AS high_balance,
           first(on_date ORDER BY balance, on_date) AS low_date
    FROM account_days GROUP BY ALL
)
SELECT period_start, account_id,
       CAST(sign(cents) * ((2 * abs(cents) + days) // (2 * days)) AS DECIMAL(28, 0)) * 0.01
           AS average_balance,
       low_balance, high_balance, low_date
FROM months
