SELECT d.account_id, max(l.posting_date) AS last_posting_date,
       CAST(d.on_date - max(l.posting_date) AS INTEGER) AS idle_days, d.balance
FROM account_days d LEFT JOIN legs l ON l.account_id = d.account_id AND l.posting_date <= d.on_date
WHERE d.on_date = DATE '2024-03-31'
GROUP BY d.account_id, d.on_date, d.balance
HAVING count(*) FILTER (WHERE l.posting_date >= DATE '2024-03-02') = 0
