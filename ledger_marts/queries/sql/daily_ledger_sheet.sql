SELECT on_date, ledger_account, side, currency_id,
       sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM account_days GROUP BY ALL
