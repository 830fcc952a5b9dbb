WITH lines AS (
    SELECT *, trim(line, E' \t\r\f' || chr(11)) AS core
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT source, core, true AS goes
    FROM lines JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) USING (source)
    WHERE core <> ''
    GROUP BY source, core, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 100 * count(DISTINCT doc_id) > 2 * pages
)
SELECT d.doc_id, d.source,
    CASE WHEN d.text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') END AS text,
    count(line) AS n_lines, count(goes) AS n_dropped
FROM documents d
LEFT JOIN (SELECT * FROM lines LEFT JOIN boilerplate USING (source, core)) USING (doc_id)
GROUP BY d.doc_id, d.source, d.text
