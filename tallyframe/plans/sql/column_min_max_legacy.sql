-- uses: numeric
SELECT column_index, least(coalesce(min(CASE WHEN NOT isnan(v) THEN v END), 2147483647.0), 2147483647.0) AS min_value,
  greatest(coalesce(max(CASE WHEN NOT isnan(v) THEN v END), 0.0), 0.0) AS max_value FROM cells GROUP BY column_index
