SELECT d.on_date, ledger_account,
       count(DISTINCT account_id) FILTER (WHERE t.on_date = d.on_date) AS active_day,
       count(DISTINCT account_id) AS active_30_days
FROM turnover t JOIN md_account_d USING (account_id)
JOIN quarter_days d ON t.on_date BETWEEN d.on_date - 29 AND d.on_date
WHERE ledger_account IS NOT NULL GROUP BY ALL
