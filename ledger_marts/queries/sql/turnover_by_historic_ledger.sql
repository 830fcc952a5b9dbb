WITH attributed AS (
    SELECT t.*, a.ledger_account AS stored_ledger, coalesce((
        SELECT last(g.ledger_account ORDER BY seq) FROM good_accounts g
        WHERE g.account_id = t.account_id AND g.file_date <= t.on_date
    ), a.ledger_account) AS historic_ledger
    FROM turnover t JOIN quarter_days USING (on_date) LEFT JOIN md_account_d a USING (account_id)
)
SELECT CAST(date_trunc('month', on_date) AS DATE) AS period_start, stored_ledger, historic_ledger,
       sum(debit) AS debit, sum(credit) AS credit, CAST(sum(legs) AS BIGINT) AS legs
FROM attributed GROUP BY ALL
