WITH interim AS (
    SELECT account_id, ledger_account, side, is_local IS TRUE AS is_local,
           sum(IF(on_date = DATE '2024-02-29', balance, 0)) AS opening,
           sum(IF(on_date >= DATE '2024-03-01', debit, 0)) AS debit,
           sum(IF(on_date >= DATE '2024-03-01', credit, 0)) AS credit,
           sum(IF(on_date = DATE '2024-03-15', balance, 0)) AS closing
    FROM account_days LEFT JOIN md_currency_d USING (currency_id)
    WHERE on_date <= DATE '2024-03-15' GROUP BY ALL
)
SELECT DATE '2024-03-01' AS period_start, DATE '2024-03-15' AS period_end, ledger_account, side,
       sum(IF(is_local, opening, 0)) AS opening_local,
       sum(IF(is_local, 0, opening)) AS opening_foreign, sum(opening) AS opening_total,
       sum(IF(is_local, debit, 0)) AS debit_local,
       sum(IF(is_local, 0, debit)) AS debit_foreign, sum(debit) AS debit_total,
       sum(IF(is_local, credit, 0)) AS credit_local,
       sum(IF(is_local, 0, credit)) AS credit_foreign, sum(credit) AS credit_total,
       sum(IF(is_local, closing, 0)) AS closing_local,
       sum(IF(is_local, 0, closing)) AS closing_foreign, sum(closing) AS closing_total
FROM interim GROUP BY ledger_account, side
