WITH laid_out AS (
    SELECT posting_date, debit_account_id, credit_account_id, amount, entered_at,
           sum(abs(amount)) OVER (
               ORDER BY posting_date, entered_at, debit_account_id, credit_account_id, amount
               ROWS UNBOUNDED PRECEDING) AS cumulative
    FROM counted
)
SELECT *, CAST(CAST(cumulative * 100 AS HUGEINT) // 50000000
             - CAST((cumulative - abs(amount)) * 100 AS HUGEINT) // 50000000 AS BIGINT) AS hits
FROM laid_out WHERE hits > 0
