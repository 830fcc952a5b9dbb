WITH RECURSIVE edges AS (
    SELECT debit_account_id AS src, credit_account_id AS dst, sum(amount) AS weight
    FROM counted WHERE src <> dst GROUP BY ALL HAVING sum(amount) > 0
),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
-- Each node also sends nothing to itself, which keeps it in every iteration.
shares AS (
    SELECT src, dst, false AS dead_end,
           CAST(weight AS DOUBLE) / CAST(sum(weight) OVER (PARTITION BY src) AS DOUBLE) AS share
    FROM edges
    UNION ALL
    SELECT node, node, node NOT IN (SELECT src FROM edges), 0 FROM nodes
),
ranks(iteration, node, score) AS (
    SELECT 0, node, CAST(1 AS DOUBLE) / count(*) OVER () FROM nodes
    UNION ALL
    SELECT iteration + 1, dst,
           (0.15 + 0.85 * sum(stranded) OVER ()) / count(*) OVER () + 0.85 * received
    FROM (
        SELECT iteration, dst, sum(score * share) AS received,
               sum(IF(dead_end, score, 0)) AS stranded
        FROM ranks JOIN shares ON src = node WHERE iteration < 20 GROUP BY ALL
    )
)
SELECT node AS account_id, score FROM ranks WHERE iteration = 20
