WITH latest AS (
    SELECT * FROM ft_balance_f WHERE balance IS NOT NULL AND on_date < DATE '2024-03-01'
    QUALIFY on_date = max(on_date) OVER (PARTITION BY account_id)
),
rolled AS (
    SELECT a.account_id, s.on_date AS snapshot_date, s.balance AS snapshot_balance,
           a.sign * (SELECT coalesce(sum(debit - credit), 0) FROM turnover t
                     WHERE t.account_id = a.account_id AND t.on_date < DATE '2024-03-01'
                       AND (s.on_date IS NULL OR t.on_date > s.on_date)) AS movement
    FROM accounts a LEFT JOIN latest s USING (account_id)
)
SELECT *, coalesce(snapshot_balance, 0) + movement AS opening_balance FROM rolled
