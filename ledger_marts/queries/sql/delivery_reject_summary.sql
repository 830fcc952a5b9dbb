-- Lists every field of every record with its verdict, and takes each record's first bad field.
WITH verdicts(target_table, names, passed) AS (
    SELECT 'ds.md_account_d', ['account_id', 'ledger_account', 'side', 'currency_id'],
           [regexp_full_match(account_id, ' *[0-9]{1,18} *'),
            regexp_full_match(ledger_account, ' *[0-9]{5} *'),
            regexp_full_match(side, ' *[AL] *'),
            regexp_full_match(currency_id, ' *[0-9]{1,18} *')]
    FROM account_csv
    UNION ALL
    SELECT 'ds.ft_balance_f', ['on_date', 'account_id', 'balance'],
           [regexp_full_match(on_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND year(TRY_CAST(on_date AS DATE)) > 0,
            regexp_full_match(account_id, ' *[0-9]{1,18} *'),
            regexp_full_match(balance, ' *-?[0-9]{1,16}([.][0-9]{1,2})? *')]
    FROM balance_csv
    UNION ALL
    SELECT 'ds.md_currency_d', ['currency_id', 'currency_code', 'is_local'],
           [regexp_full_match(currency_id, ' *[0-9]{1,18} *'),
            regexp_full_match(currency_code, ' *[0-9]{3} *'),
            lower(trim(is_local, ' ')) IN ('true', 'false')]
    FROM currency_csv
    UNION ALL
    SELECT 'ds.md_rate_d', ['currency_id', 'rate_date', 'rate', 'rate_not_positive'],
           [regexp_full_match(currency_id, ' *[0-9]{1,18} *'),
            regexp_full_match(rate_date, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{4} *')
                AND year(try_strptime(trim(rate_date, ' '), '%d.%m.%Y')) > 0,
            regexp_full_match(rate, ' *-?[0-9]{1,12}(,[0-9]{1,6})? *'),
            regexp_full_match(rate, '[^-]*[1-9][^-]*')]
    FROM rate_csv
    UNION ALL
    SELECT 'dm.dm_f101_round_f_v2',
           ['period_start', 'period_end', 'ledger_account', 'side']
               || flatten([[measure || part FOR part IN ['_local', '_foreign', '_total']]
                           FOR measure IN ['opening', 'debit', 'credit', 'closing']])
               || ['period_reversed'],
           [regexp_full_match(day, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND year(TRY_CAST(day AS DATE)) > 0 FOR day IN [period_start, period_end]]
               || [regexp_full_match(ledger_account, ' *[0-9]{5} *'),
                   regexp_full_match(side, ' *[AL] *')]
               || [regexp_full_match(amount, ' *-?[0-9]{1,26}([.][0-9]{1,2})? *')
                   FOR amount IN amounts]
               || [TRY_CAST(period_start AS DATE) <= TRY_CAST(period_end AS DATE)]
    FROM (SELECT *, list_value(*COLUMNS('_(local|foreign|total)$')) AS amounts FROM f101_csv)
),
reasons(target_table, reject_reason) AS (
    SELECT target_table, names[list_position([ok IS TRUE FOR ok IN passed], false)] FROM verdicts
    UNION ALL
    SELECT 'ds.ft_posting_f', reject_reason FROM checked_lines
)
SELECT target_table, reject_reason, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY target_table) AS share
FROM reasons GROUP BY 1, 2 QUALIFY reject_reason IS NOT NULL
