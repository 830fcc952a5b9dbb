SELECT file_name, line_no, posting_date, debit_account_id, credit_account_id, amount, narrative,
       reject_reason
FROM checked_lines LEFT JOIN good_lines USING (file_name, line_no)
