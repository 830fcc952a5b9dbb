SELECT n.on_date, n.account_id,
       coalesce(sum(t.debit) FILTER (WHERE t.on_date = n.on_date), 0) AS debit,
       coalesce(sum(t.credit) FILTER (WHERE t.on_date = n.on_date), 0) AS credit,
       n.snapshot + n.sign * coalesce(sum(t.debit - t.credit), 0) AS balance
FROM (SELECT *, unnest([DATE '2024-04-01', DATE '2024-04-02']) AS on_date FROM accounts) n
LEFT JOIN turnover t
    ON t.account_id = n.account_id AND t.on_date BETWEEN DATE '2024-01-01' AND n.on_date
GROUP BY n.on_date, n.account_id, n.snapshot, n.sign
