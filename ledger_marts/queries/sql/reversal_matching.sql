-- Walks each group in order with an explicit stack of the postings not yet cancelled.
WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY debit_account_id, credit_account_id, abs(amount)) AS grp,
           row_number() OVER (pair ORDER BY entered_at, amount < 0, posting_date) AS n
    FROM counted WHERE amount <> 0
    WINDOW pair AS (PARTITION BY debit_account_id, credit_account_id, abs(amount))
    QUALIFY min(amount) OVER pair < 0
),
walk(grp, n, stack, cancelled) AS (
    SELECT DISTINCT grp, CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST(NULL AS BIGINT) FROM numbered
    UNION ALL
    SELECT p.grp, p.n, IF(amount > 0, list_append(stack, p.n), array_pop_back(stack)),
           IF(amount < 0, stack[-1], NULL)
    FROM walk w JOIN numbered p ON p.grp = w.grp AND p.n = w.n + 1
)
SELECT r.posting_date, r.debit_account_id, r.credit_account_id, r.amount, r.entered_at,
       o.posting_date AS original_date, o.entered_at AS original_entered_at
FROM numbered r
JOIN walk w ON w.grp = r.grp AND w.n = r.n
LEFT JOIN numbered o ON o.grp = r.grp AND o.n = w.cancelled
WHERE r.amount < 0
