SELECT period_start, ledger_account, side,
       CAST(row_number() OVER (line ORDER BY abs(movement) DESC, account_id) AS INTEGER) AS place,
       account_id, movement, sum(movement) OVER line AS line_movement,
       CAST(abs(movement) AS DOUBLE) / CAST(sum(abs(movement)) OVER line AS DOUBLE) AS share
FROM (SELECT *, closing - opening AS movement FROM account_months)
WHERE movement <> 0
WINDOW line AS (PARTITION BY period_start, ledger_account, side)
QUALIFY place <= 5
