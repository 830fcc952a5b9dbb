WITH checks AS (
    SELECT *, 'opening_split' AS check_name, opening_total AS stated,
           opening_local + opening_foreign AS expected
    FROM imported_f101
    UNION ALL
    SELECT *, 'debit_split', debit_total, debit_local + debit_foreign FROM imported_f101
    UNION ALL
    SELECT *, 'credit_split', credit_total, credit_local + credit_foreign FROM imported_f101
    UNION ALL
    SELECT *, 'closing_split', closing_total, closing_local + closing_foreign FROM imported_f101
    UNION ALL
    SELECT *, 'roll_forward', closing_total,
           opening_total + IF(side = 'A', debit_total - credit_total, credit_total - debit_total)
    FROM imported_f101
    UNION ALL
    SELECT *, 'continuity', opening_total, (
        SELECT last(p.closing_total ORDER BY p.period_start) FROM imported_f101 p
        WHERE p.period_end = r.period_start - 1
          AND p.ledger_account = r.ledger_account AND p.side = r.side)
    FROM imported_f101 r
)
SELECT period_start, period_end, ledger_account, side, check_name, stated, expected
FROM checks WHERE stated <> expected
