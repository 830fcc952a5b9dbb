SELECT d.on_date, d.account_id,
       d.balance - d.sign * (sum(l.debit) - sum(l.credit)) AS old_balance, d.balance AS new_balance
FROM account_days d
JOIN legs l
    ON l.account_id = d.account_id AND l.posting_date BETWEEN DATE '2024-01-01' AND d.on_date
WHERE d.on_date <= DATE '2024-02-29' AND l.entered_at >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY d.on_date, d.account_id, d.balance, d.sign
HAVING sum(l.debit) <> sum(l.credit)
