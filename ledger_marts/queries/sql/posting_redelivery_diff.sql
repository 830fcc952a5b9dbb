SELECT posting_date, debit_account_id, credit_account_id, amount,
       count(*) - count(line_no) AS stored_count, count(line_no) AS delivered_count
FROM (SELECT * FROM ft_posting_f UNION ALL BY NAME SELECT * FROM good_lines)
WHERE posting_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-07'
GROUP BY ALL HAVING stored_count <> delivered_count
