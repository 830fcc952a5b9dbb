SELECT posting_date, account_id, leg, counterparty_id, amount, ledger_account, side, currency_code,
       CASE WHEN leg || side IN ('DA', 'CL') THEN amount
            WHEN leg || side IN ('CA', 'DL') THEN -amount END AS balance_effect
FROM legs LEFT JOIN md_account_d USING (account_id) LEFT JOIN md_currency_d USING (currency_id)
