WITH months(period_start) AS (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01')),
signed AS (
    SELECT account_id, posting_date, IF(leg = 'D', amount, -amount) AS amount,
           IF(leg = 'D', amount_in_currency, -amount_in_currency) AS units
    FROM ft_currency_leg_f l
    WHERE leg IN ('D', 'C') AND posting_date >= DATE '2024-01-01'
      AND l.amount IS NOT NULL AND amount_in_currency IS NOT NULL
),
positions AS (
    SELECT period_start, a.account_id, ledger_account, side, currency_id, sign,
           coalesce(any_value(balance_in_currency), 0)
               + sign * sum(IF(posting_date < period_start, units, 0)) AS opening,
           coalesce(any_value(balance_in_currency), 0)
               + sign * sum(IF(posting_date <= last_day(period_start), units, 0)) AS closing,
           sign * sum(IF(last_day(posting_date) = last_day(period_start), amount, 0)) AS booked
    FROM (FROM accounts, months) a
    LEFT JOIN ft_currency_balance_f b ON b.account_id = a.account_id AND on_date = DATE '2023-12-31'
    LEFT JOIN signed s ON s.account_id = a.account_id
    LEFT JOIN md_currency_d USING (currency_id)
    WHERE is_local IS NOT TRUE GROUP BY 1, 2, 3, 4, 5, 6
),
rated AS (
    SELECT *,
           (SELECT arg_max(r.rate, rate_date) FROM rates r
            WHERE r.currency_id = p.currency_id AND rate_date < period_start) AS opening_rate,
           (SELECT arg_max(r.rate, rate_date) FROM rates r
            WHERE r.currency_id = p.currency_id AND rate_date <= last_day(period_start)) AS rate
    FROM positions p
)
SELECT period_start, ledger_account, side, currency_id, rate, sum(closing) AS closing_position,
       sum(round(opening * opening_rate, 2)) AS opening_value, sum(booked) AS booked,
       sum(round(closing * rate, 2)) AS closing_value,
       sign * (closing_value - opening_value - sum(booked)) AS gain
FROM rated GROUP BY 1, 2, 3, 4, 5, sign
