WITH compared AS (
    SELECT on_date, account_id, s.balance AS reported, d.balance AS computed,
           s.balance - d.balance AS difference,
           d.sign * (SELECT coalesce(sum(l.debit) - sum(l.credit), 0) FROM legs l
                     WHERE l.account_id = d.account_id
                       AND l.posting_date BETWEEN DATE '2024-01-01' AND d.on_date
                       AND CAST(l.entered_at AS DATE) > d.on_date) AS late_effect
    FROM ft_balance_f s JOIN account_days d USING (on_date, account_id)
    WHERE s.balance IS NOT NULL
)
SELECT *, CASE WHEN difference = 0 THEN 'match' WHEN difference + late_effect = 0 THEN 'timing'
               ELSE 'break' END AS status
FROM compared
