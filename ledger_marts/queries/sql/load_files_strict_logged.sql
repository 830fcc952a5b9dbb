WITH files AS (
    SELECT file_name, count(j.line_no) AS lines, nullif(count(reject_reason), 0) AS bad,
           min(j.line_no) FILTER (WHERE reject_reason IS NOT NULL) AS first_bad
    FROM (SELECT DISTINCT file_name FROM posting_csv) LEFT JOIN checked_lines j USING (file_name)
    GROUP BY ALL
)
SELECT file_name AS step, IF(bad IS NULL, 'SUCCEEDED', 'FAILED') AS status,
       IF(bad IS NULL, lines, NULL) AS rows_written, bad AS bad_lines, first_bad AS first_bad_line,
       'bad lines: ' || bad || ', from line ' || first_bad || ' on' AS error_text
FROM files
UNION ALL
SELECT file_name, 'STARTED', NULL, NULL, NULL, NULL FROM files
