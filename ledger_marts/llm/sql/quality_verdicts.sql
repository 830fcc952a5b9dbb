WITH parts AS (
    SELECT doc_id, source, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (SELECT * FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), signals AS (
    SELECT doc_id, source, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM repeated r WHERE r.doc_id = parts.doc_id) AS n_repeat_words
    FROM parts
), judged AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words < 20 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repetitive' END,
            CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END,
            CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END
        ) AS broken_rules
    FROM signals
), hosts AS (
    SELECT source, count(*) AS pages, count_if(broken_rules <> '') AS failures,
        sum(failures) OVER () / sum(pages) OVER () AS mean
    FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT CASE WHEN unknown THEN 2 WHEN correlation <= 0 THEN 1000
        ELSE least(greatest(1 / correlation - 1, 2), 1000) END AS weight
    FROM (
        SELECT count(*) < 2 OR count(*) = sum(pages) OR min(mean) IN (0, 1) AS unknown,
            (sum(pages * pow(failures / pages - mean, 2) / (mean * (1 - mean))) - (count(*) - 1))
                / (sum(pages) - sum(pages * pages) / sum(pages) - (count(*) - 1)) AS correlation
        FROM hosts
    )
), verdicts AS (
    SELECT source, (failures + mean * weight) / (pages + weight) AS rate,
        rate - 2 * sqrt(rate * (1 - rate) / (pages + weight + 1)) > greatest(0.5, mean) AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    broken_rules = '' AND rejected IS NOT TRUE AS kept, broken_rules, rejected IS TRUE AS host_rejected
FROM judged LEFT JOIN verdicts USING (source)
