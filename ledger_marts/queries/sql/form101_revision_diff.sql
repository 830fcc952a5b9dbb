WITH dated AS (
    SELECT *, min(file_date) OVER period AS first_date, max(file_date) OVER period AS last_date
    FROM good_f101 WINDOW period AS (PARTITION BY period_start, period_end)
),
cells AS (
    UNPIVOT dated ON COLUMNS('_(local|foreign|total)$') INTO NAME measure VALUE amount
)
SELECT period_start, period_end, ledger_account, side, measure,
       last(amount ORDER BY seq) FILTER (WHERE file_date = first_date) AS old_value,
       last(amount ORDER BY seq) FILTER (WHERE file_date = last_date) AS new_value
FROM cells GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value
