SELECT on_date, account_id, count(DISTINCT seq) AS versions,
       min(g.balance) AS low_balance, max(g.balance) AS high_balance,
       last(g.balance ORDER BY seq) AS winning_balance, s.balance AS stored_balance
FROM good_balances g LEFT JOIN ft_balance_f s USING (on_date, account_id)
GROUP BY ALL HAVING count(DISTINCT g.balance) > 1
