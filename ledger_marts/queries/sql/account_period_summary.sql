SELECT period_start, account_id, opening, debit, credit, closing, legs FROM account_months
