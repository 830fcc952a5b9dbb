WITH RECURSIVE steps AS (
    SELECT * FROM counted WHERE amount > 0 AND credit_account_id IN (FROM customers)
),
chains(hops, account_id, reached_at) AS (
    SELECT 1, credit_account_id, entered_at
    FROM steps ANTI JOIN md_account_d ON account_id = debit_account_id
    UNION
    SELECT hops + 1, credit_account_id, entered_at
    FROM chains JOIN steps ON debit_account_id = account_id AND entered_at > reached_at
    WHERE hops < 5
)
SELECT account_id, min(hops) AS min_hops, min(reached_at) AS first_reached_at
FROM chains GROUP BY ALL
