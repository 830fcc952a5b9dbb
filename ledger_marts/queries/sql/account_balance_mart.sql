SELECT on_date, account_id, balance FROM account_days
