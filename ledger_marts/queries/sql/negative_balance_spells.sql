SELECT account_id, min(on_date) AS first_date, max(on_date) AS last_date,
       CAST(count(*) AS INTEGER) AS days, min(balance) AS low_balance,
       max(on_date) = DATE '2024-03-31' AS still_open
FROM (
    SELECT *, on_date - CAST(row_number()
        OVER (PARTITION BY account_id ORDER BY on_date) AS INTEGER) AS island
    FROM account_days WHERE balance < 0
)
GROUP BY account_id, island
