WITH rated AS (
    SELECT t.*, a.currency_id, (
        SELECT last(rate ORDER BY rate_date) FROM rates r
        WHERE r.currency_id = a.currency_id AND r.rate_date <= t.on_date) AS rate
    FROM turnover t JOIN quarter_days USING (on_date) JOIN md_account_d a USING (account_id)
    LEFT JOIN md_currency_d c ON c.currency_id = a.currency_id
    WHERE c.is_local IS NOT TRUE
),
scaled AS (
    SELECT *, CAST(CAST(rate AS DECIMAL(28, 6)) * 1000000 AS HUGEINT) AS r,
           CAST(debit * 100000000 AS HUGEINT) AS d, CAST(credit * 100000000 AS HUGEINT) AS c
    FROM rated
)
SELECT on_date, account_id, currency_id, debit, credit, rate,
       CAST(sign(d) * ((2 * abs(d) + r) // (2 * r)) AS DECIMAL(28, 0)) * 0.01 AS debit_in_currency,
       CAST(sign(c) * ((2 * abs(c) + r) // (2 * r)) AS DECIMAL(28, 0)) * 0.01 AS credit_in_currency
FROM scaled
