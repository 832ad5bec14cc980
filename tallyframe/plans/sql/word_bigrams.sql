toks AS (SELECT regexp_extract_all(summary, '[^ \t\n\r\f]+') AS t FROM incident_reports WHERE summary IS NOT NULL),
pairs AS (SELECT t[i] AS first, t[i + 1] AS second FROM (SELECT t, unnest(range(1, len(t))) AS i FROM toks))
SELECT first, second, count(*) AS pair_count FROM pairs GROUP BY ALL
