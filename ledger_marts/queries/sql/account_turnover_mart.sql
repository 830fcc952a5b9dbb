SELECT on_date, account_id, debit, credit FROM turnover JOIN quarter_days USING (on_date)
