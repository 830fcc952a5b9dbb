WITH days AS (
    SELECT account_id, DATE '2024-03-31' - on_date AS age, greatest(debit - credit, 0) AS increase,
           first(balance) OVER backwards AS closing,
           sum(greatest(debit - credit, 0)) OVER backwards AS since
    FROM account_days WHERE side = 'A'
    WINDOW backwards AS (PARTITION BY account_id ORDER BY on_date DESC)
),
assigned AS (
    SELECT *, least(increase, greatest(closing - (since - increase), 0)) AS taken
    FROM days WHERE closing > 0
)
SELECT account_id, closing AS balance,
       sum(taken) FILTER (WHERE age <= 30) AS age_0_30,
       sum(taken) FILTER (WHERE age BETWEEN 31 AND 60) AS age_31_60,
       sum(taken) FILTER (WHERE age BETWEEN 61 AND 90) AS age_61_90,
       closing - sum(taken) AS age_over_90
FROM assigned GROUP BY account_id, closing
