SELECT file_name,
       bool_or(line_no = 1 AND line_text =
           'posting_date,debit_account_id,credit_account_id,amount,narrative') AS header_ok,
       count(amount) AS good_lines, count(reject_reason) AS bad_lines,
       min(posting_date) AS first_date, max(posting_date) AS last_date,
       coalesce(sum(amount), 0) AS amount
FROM posting_csv
LEFT JOIN checked_lines USING (file_name, line_no)
LEFT JOIN good_lines USING (file_name, line_no)
GROUP BY ALL
