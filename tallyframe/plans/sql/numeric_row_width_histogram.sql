-- uses: numeric
SELECT CAST(len(fields) AS INTEGER) AS width, count(*) AS lines FROM numeric_status WHERE status = 'good' GROUP BY 1
