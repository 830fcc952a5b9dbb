SELECT account_id, min(on_date) AS valid_from, max(on_date) AS valid_to, balance
FROM (
    SELECT *, on_date - CAST(row_number()
        OVER (PARTITION BY account_id, balance ORDER BY on_date) AS INTEGER) AS island
    FROM account_days
)
GROUP BY account_id, balance, island
