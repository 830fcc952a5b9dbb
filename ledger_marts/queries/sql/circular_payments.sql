WITH flows AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS period_start,
           debit_account_id AS src, credit_account_id AS dst, sum(amount) AS flow
    FROM counted WHERE src <> dst AND src IN (FROM customers) AND dst IN (FROM customers)
    GROUP BY ALL HAVING sum(amount) > 0
)
SELECT a.period_start, a.src AS account_a, b.src AS account_b, c.src AS account_c,
       least(a.flow, b.flow, c.flow) AS circulated
FROM flows a
JOIN flows b ON b.period_start = a.period_start AND b.src = a.dst
JOIN flows c ON c.period_start = a.period_start AND c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
