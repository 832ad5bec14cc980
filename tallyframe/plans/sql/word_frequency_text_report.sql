counts AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(summary, '[^ \t\n\r\f]+')) AS word FROM incident_reports WHERE summary IS NOT NULL)
  GROUP BY word)
SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM (SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM counts)
