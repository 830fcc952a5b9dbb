WITH per_account AS (
    SELECT m.period_start, m.account_id, m.ledger_account, m.side, m.closing,
           IF(m.side = 'A', 1, -1) * coalesce(sum(l.debit) - sum(l.credit), 0) AS effect,
           coalesce(sum(l.debit) FILTER (WHERE l.posting_date >= m.period_start), 0) AS debit,
           coalesce(sum(l.credit) FILTER (WHERE l.posting_date >= m.period_start), 0) AS credit
    FROM account_months m
    LEFT JOIN legs l ON l.account_id = m.account_id
        AND l.posting_date BETWEEN DATE '2024-01-01' AND last_day(m.period_start)
        AND CAST(l.entered_at AS DATE) > last_day(m.period_start)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT period_start, ledger_account, side, sum(closing - effect) AS closing_then,
       sum(closing) AS closing_now, sum(debit) AS late_debit, sum(credit) AS late_credit
FROM per_account GROUP BY ALL
