WITH marked AS (
    SELECT *,
           coalesce(entered_at > lag(entered_at) OVER payment + INTERVAL 600 SECOND, true) AS opens
    FROM counted WHERE amount > 0
    WINDOW payment AS (
        PARTITION BY posting_date, debit_account_id, credit_account_id, amount ORDER BY entered_at)
),
runs AS (
    SELECT *, max(IF(opens, entered_at, NULL)) OVER payment AS first_entered_at FROM marked
    WINDOW payment AS (
        PARTITION BY posting_date, debit_account_id, credit_account_id, amount ORDER BY entered_at)
)
SELECT posting_date, debit_account_id, credit_account_id, amount, first_entered_at,
       max(entered_at) AS last_entered_at, count(*) AS postings, sum(amount) - amount AS excess
FROM runs GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
