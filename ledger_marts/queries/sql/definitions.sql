-- Shared definitions. Every other statement in this folder may refer to them.
WITH quarter_days AS (
    SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS on_date FROM range(91) AS days(i)
),
counted AS (
    SELECT * FROM ft_posting_f
    WHERE debit_account_id IS NOT NULL AND credit_account_id IS NOT NULL AND amount IS NOT NULL
),
legs AS (
    SELECT posting_date, entered_at, 'D' AS leg, debit_account_id AS account_id,
           credit_account_id AS counterparty_id, amount, amount AS debit, 0 AS credit
    FROM counted
    UNION ALL
    SELECT posting_date, entered_at, 'C', credit_account_id, debit_account_id, amount, 0, amount
    FROM counted
),
turnover AS (
    SELECT posting_date AS on_date, account_id,
           sum(debit) AS debit, sum(credit) AS credit, count(*) AS legs
    FROM legs GROUP BY ALL
),
accounts AS (
    SELECT a.*, IF(a.side = 'A', 1, -1) AS sign, coalesce(b.balance, 0) AS snapshot
    FROM md_account_d a
    LEFT JOIN ft_balance_f b ON b.account_id = a.account_id AND b.on_date = DATE '2023-12-31'
    WHERE a.side IN ('A', 'L')
),
customers AS (SELECT account_id FROM md_account_d WHERE side = 'L'),
account_days AS (
    SELECT a.*, CAST(date_trunc('month', a.on_date) AS DATE) AS period_start,
           coalesce(t.debit, 0) AS debit, coalesce(t.credit, 0) AS credit,
           coalesce(t.legs, 0) AS legs,
           a.snapshot + a.sign * sum(coalesce(t.debit - t.credit, 0))
               OVER (PARTITION BY a.account_id ORDER BY a.on_date) AS balance
    FROM (SELECT *, unnest((SELECT list(on_date) FROM quarter_days)) AS on_date FROM accounts) a
    LEFT JOIN turnover t ON t.account_id = a.account_id AND t.on_date = a.on_date
),
account_months AS (
    SELECT period_start, account_id, ledger_account, side, currency_id,
           first(balance - sign * (debit - credit) ORDER BY on_date) AS opening,
           sum(debit) AS debit, sum(credit) AS credit,
           last(balance ORDER BY on_date) AS closing, CAST(sum(legs) AS BIGINT) AS legs
    FROM account_days GROUP BY ALL
),
form101 AS (
    SELECT period_start, last_day(period_start) AS period_end, ledger_account, side,
           sum(IF(is_local, opening, 0)) AS opening_local,
           sum(IF(is_local, 0, opening)) AS opening_foreign, sum(opening) AS opening_total,
           sum(IF(is_local, debit, 0)) AS debit_local,
           sum(IF(is_local, 0, debit)) AS debit_foreign, sum(debit) AS debit_total,
           sum(IF(is_local, credit, 0)) AS credit_local,
           sum(IF(is_local, 0, credit)) AS credit_foreign, sum(credit) AS credit_total,
           sum(IF(is_local, closing, 0)) AS closing_local,
           sum(IF(is_local, 0, closing)) AS closing_foreign, sum(closing) AS closing_total
    FROM account_months LEFT JOIN md_currency_d USING (currency_id) GROUP BY ALL
),
good_accounts AS (
    SELECT seq, file_date, TRY_CAST(trim(r.account_id, ' ') AS BIGINT) AS account_id, account_name,
           trim(r.ledger_account, ' ') AS ledger_account, trim(r.side, ' ') AS side,
           TRY_CAST(trim(r.currency_id, ' ') AS BIGINT) AS currency_id
    FROM account_csv r
    WHERE regexp_full_match(r.account_id, ' *[0-9]{1,18} *')
      AND regexp_full_match(r.currency_id, ' *[0-9]{1,18} *')
      AND regexp_full_match(r.ledger_account, ' *[0-9]{5} *')
      AND regexp_full_match(r.side, ' *[AL] *')
),
good_balances AS (
    SELECT seq, TRY_CAST(trim(r.on_date, ' ') AS DATE) AS on_date,
           TRY_CAST(trim(r.account_id, ' ') AS BIGINT) AS account_id,
           TRY_CAST(trim(r.balance, ' ') AS DECIMAL(18, 2)) AS balance
    FROM balance_csv r
    WHERE regexp_full_match(r.on_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
      AND year(TRY_CAST(trim(r.on_date, ' ') AS DATE)) > 0
      AND regexp_full_match(r.account_id, ' *[0-9]{1,18} *')
      AND regexp_full_match(r.balance, ' *-?[0-9]{1,16}([.][0-9]{1,2})? *')
),
rates AS (
    SELECT currency_id, rate_date, last(rate ORDER BY seq) AS rate
    FROM (
        SELECT seq, TRY_CAST(trim(r.currency_id, ' ') AS BIGINT) AS currency_id,
               CAST(try_strptime(trim(r.rate_date, ' '), '%d.%m.%Y') AS DATE) AS rate_date,
               TRY_CAST(replace(trim(r.rate, ' '), ',', '.') AS DECIMAL(18, 6)) AS rate
        FROM rate_csv r
        WHERE regexp_full_match(r.currency_id, ' *[0-9]{1,18} *')
          AND regexp_full_match(r.rate_date, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{4} *')
          AND regexp_full_match(r.rate, ' *[0-9]{1,12}(,[0-9]{1,6})? *')
    )
    WHERE year(rate_date) > 0 AND rate > 0 GROUP BY ALL
),
good_f101 AS (
    SELECT * FROM (
        SELECT seq, file_date, TRY_CAST(trim(COLUMNS('^period_'), ' ') AS DATE),
               trim(COLUMNS('^(ledger_account|side)$'), ' '),
               TRY_CAST(trim(COLUMNS('_(local|foreign|total)$'), ' ') AS DECIMAL(28, 2))
        FROM f101_csv r
        WHERE regexp_full_match(COLUMNS('^period_'), ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND regexp_full_match(r.ledger_account, ' *[0-9]{5} *')
          AND regexp_full_match(r.side, ' *[AL] *')
          AND regexp_full_match(
              COLUMNS('_(local|foreign|total)$'), ' *-?[0-9]{1,26}([.][0-9]{1,2})? *')
    )
    WHERE year(period_start) > 0 AND period_start <= period_end
),
imported_f101 AS (
    SELECT * EXCLUDE (seq, file_date) FROM good_f101
    QUALIFY file_date = max(file_date) OVER (PARTITION BY period_start, period_end)
        AND row_number() OVER (
            PARTITION BY period_start, period_end, file_date, ledger_account, side
            ORDER BY seq DESC) = 1
),
line_fields AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS has_shape,
           [IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM posting_csv
    WHERE line_text NOT IN ('', 'posting_date,debit_account_id,credit_account_id,amount,narrative')
),
checked_lines AS (
    SELECT *, CASE
        WHEN NOT has_shape THEN 'shape'
        WHEN NOT regexp_full_match(f[1], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            OR coalesce(year(TRY_CAST(trim(f[1], ' ') AS DATE)), 0) < 1 THEN 'posting_date'
        WHEN NOT regexp_full_match(f[2], ' *[0-9]{1,18} *') THEN 'debit_account_id'
        WHEN NOT regexp_full_match(f[3], ' *[0-9]{1,18} *') THEN 'credit_account_id'
        WHEN NOT regexp_full_match(f[4], ' *-?[0-9]{1,16}([.][0-9]{1,2})? *') THEN 'amount'
    END AS reject_reason
    FROM line_fields
),
good_lines AS (
    SELECT file_name, line_no, TRY_CAST(trim(f[1], ' ') AS DATE) AS posting_date,
           TRY_CAST(trim(f[2], ' ') AS BIGINT) AS debit_account_id,
           TRY_CAST(trim(f[3], ' ') AS BIGINT) AS credit_account_id,
           TRY_CAST(trim(f[4], ' ') AS DECIMAL(18, 2)) AS amount, nullif(f[5], '') AS narrative
    FROM checked_lines WHERE reject_reason IS NULL
),
log_entries AS (
    SELECT run_id, step, status, logged_at, max(rows_written) AS rows_written,
           row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at,
               list_position(['STARTED', 'FAILED', 'SUCCEEDED'], status)) AS n
    FROM etl_log WHERE status IN ('STARTED', 'FAILED', 'SUCCEEDED') GROUP BY 1, 2, 3, 4
),
attempts AS (
    SELECT s.run_id, s.step,
           CAST(row_number() OVER (PARTITION BY s.run_id, s.step ORDER BY s.n) AS INTEGER)
               AS attempt,
           s.logged_at AS started_at, coalesce(e.status, 'UNFINISHED') AS outcome,
           (epoch_us(e.logged_at) - epoch_us(s.logged_at)) // 1000 AS duration_ms, e.rows_written,
           NOT EXISTS (SELECT 1 FROM log_entries l WHERE l.run_id = s.run_id AND l.step = s.step
                       AND l.n > s.n AND l.status <> 'FAILED') AS needs_restart
    FROM log_entries s
    LEFT JOIN log_entries e
        ON e.run_id = s.run_id AND e.step = s.step AND e.n = s.n + 1 AND e.status <> 'STARTED'
    WHERE s.status = 'STARTED'
)
