-- uses: numeric
SELECT column_index, min(CASE WHEN NOT isnan(f) THEN f END) AS min_value, max(CASE WHEN NOT isnan(f) THEN f END) AS max_value FROM cells GROUP BY column_index
