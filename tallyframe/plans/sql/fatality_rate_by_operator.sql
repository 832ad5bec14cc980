-- uses: incidents
SELECT operator, count(*) AS reports,
  CAST(sum(CASE WHEN aboard IS NOT NULL AND fatalities IS NOT NULL THEN fatalities END) AS DOUBLE)
    / nullif(CAST(sum(CASE WHEN aboard IS NOT NULL AND fatalities IS NOT NULL THEN aboard END) AS DOUBLE), 0) AS fatality_rate
FROM reports WHERE operator IS NOT NULL GROUP BY operator
