-- uses: numeric
, mm AS (SELECT column_index, min(CASE WHEN NOT isnan(v) THEN v END) AS mn, max(CASE WHEN NOT isnan(v) THEN v END) AS mx FROM cells GROUP BY column_index)
SELECT column_index, 'min' AS stat, mn AS value, CAST(2 * column_index - 1 AS INTEGER) AS "order" FROM mm
UNION ALL SELECT column_index, 'max', mx, CAST(2 * column_index AS INTEGER) FROM mm
