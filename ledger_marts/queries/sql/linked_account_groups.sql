-- Spreads the least id along the links until no account learns of a smaller one.
WITH RECURSIVE pays AS (
    SELECT DISTINCT debit_account_id AS a, credit_account_id AS b FROM counted
    WHERE amount > 0 AND a <> b AND a IN (FROM customers) AND b IN (FROM customers)
),
links AS (SELECT a, b FROM pays INTERSECT SELECT b, a FROM pays),
labels(account_id, group_id) USING KEY (account_id) AS (
    SELECT account_id, account_id FROM customers
    UNION ALL
    SELECT b, min(sender.group_id)
    FROM labels sender JOIN links ON a = sender.account_id
    JOIN recurring.labels receiver ON receiver.account_id = b
    WHERE sender.group_id < receiver.group_id GROUP BY b
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE a = account_id) AS links
FROM labels
