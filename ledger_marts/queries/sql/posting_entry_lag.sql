WITH days AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS period_start,
           CAST(greatest(CAST(entered_at AS DATE) - last_day(posting_date), 0) AS INTEGER)
               AS days_after,
           count(*) AS postings, sum(abs(amount)) AS gross
    FROM counted GROUP BY ALL
)
SELECT d.period_start, d.days_after, d.postings, d.gross,
       sum(IF(o.days_after <= d.days_after, o.postings, 0)) / sum(o.postings) AS share_entered,
       sum(IF(o.days_after > d.days_after, o.gross, 0)) AS outstanding
FROM days d JOIN days o USING (period_start) GROUP BY ALL
