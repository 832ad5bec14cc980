reports AS (
  SELECT DISTINCT ON (report_id) *,
    CASE WHEN regexp_full_match(occurred_on, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(substring(occurred_on, 7, 4) AS INTEGER)
         WHEN regexp_full_match(occurred_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substring(occurred_on, 1, 4) AS INTEGER) END AS year
  FROM incident_reports
)
