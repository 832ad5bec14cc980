SELECT word, count(*) AS word_count FROM (SELECT unnest(regexp_extract_all(summary, '[^ \t\n\r\f]+')) AS word FROM incident_reports WHERE summary IS NOT NULL) GROUP BY word
