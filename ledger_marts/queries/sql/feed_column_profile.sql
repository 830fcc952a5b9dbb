WITH cells AS (
    SELECT 'account_csv' AS source_table, file_date, column_name, text
    FROM account_csv UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (account_id, account_name, ledger_account, side, currency_id))
    UNION ALL
    SELECT 'balance_csv', file_date, column_name, text
    FROM balance_csv UNPIVOT INCLUDE NULLS (text FOR column_name IN (on_date, account_id, balance))
)
SELECT source_table, file_date, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (WHERE regexp_full_match(text, ' *')) AS blank_count,
       count(*) FILTER (WHERE NOT regexp_full_match(text, ' *')
                          AND (text LIKE ' %' OR text LIKE '% ')) AS padded_count,
       count(DISTINCT text) AS distinct_count, CAST(max(length(text)) AS INTEGER) AS max_length
FROM cells GROUP BY ALL
