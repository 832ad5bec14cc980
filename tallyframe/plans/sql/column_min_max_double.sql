-- uses: numeric
SELECT column_index, min(CASE WHEN NOT isnan(v) THEN v END) AS min_value, max(CASE WHEN NOT isnan(v) THEN v END) AS max_value FROM cells GROUP BY column_index
