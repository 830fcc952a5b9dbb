WITH report AS (
    SELECT 'closing_foreign,closing_local,closing_total,credit_foreign,credit_local,credit_total,'
        || 'debit_foreign,debit_local,debit_total,ledger_account,'
        || 'opening_foreign,opening_local,opening_total,period_end,period_start,side' AS names
)
SELECT 'ds' AS schema_name, 'md_account_d' AS table_name,
       'account_id,account_name,currency_id,ledger_account,side' AS column_names,
       count(*) AS row_count
FROM md_account_d
UNION ALL
SELECT 'ds', 'md_currency_d', 'currency_code,currency_id,is_local', count(*) FROM md_currency_d
UNION ALL
SELECT 'ds', 'ft_balance_f', 'account_id,balance,on_date', count(*) FROM ft_balance_f
UNION ALL
SELECT 'ds', 'ft_posting_f',
       'amount,category,credit_account_id,debit_account_id,entered_at,narrative,posting_date',
       count(*)
FROM ft_posting_f
UNION ALL
SELECT 'logs', 'etl_log', 'error_text,logged_at,rows_written,run_id,status,step,target_table',
       count(*)
FROM etl_log
UNION ALL SELECT 'dm', 'dm_account_turnover_f', 'account_id,credit,debit,on_date', 0
UNION ALL SELECT 'dm', 'dm_account_balance_f', 'account_id,balance,on_date', 0
UNION ALL SELECT 'dm', 'dm_f101_round_f', names, 0 FROM report
UNION ALL SELECT 'dm', 'dm_f101_round_f_v2', names, 0 FROM report
