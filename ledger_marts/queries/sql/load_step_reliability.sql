SELECT CAST(date_trunc('month', started_at) AS DATE) AS period_start, step, count(*) AS attempts,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'UNFINISHED') AS unfinished,
       count(*) FILTER (WHERE needs_restart) AS abandoned,
       avg(IF(outcome = 'SUCCEEDED', duration_ms, NULL)) AS mean_duration_ms,
       max(IF(outcome = 'SUCCEEDED', duration_ms, NULL)) AS max_duration_ms
FROM attempts GROUP BY ALL
