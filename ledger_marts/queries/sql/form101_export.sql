SELECT period_start, period_end, count(*) AS records,
       sum(opening_total) AS opening_total, sum(debit_total) AS debit_total,
       sum(credit_total) AS credit_total, sum(closing_total) AS closing_total
FROM form101 GROUP BY ALL
