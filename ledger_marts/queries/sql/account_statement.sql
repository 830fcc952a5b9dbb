SELECT account_id, row_number() OVER lines AS line_no, posting_date, entered_at, leg,
       counterparty_id, amount,
       snapshot + sign * sum(IF(leg = 'D', amount, -amount)) OVER lines AS balance_after
FROM legs JOIN accounts USING (account_id) JOIN quarter_days ON on_date = posting_date
WINDOW lines AS (
    PARTITION BY account_id ORDER BY posting_date, entered_at, leg, counterparty_id, amount
    ROWS UNBOUNDED PRECEDING)
