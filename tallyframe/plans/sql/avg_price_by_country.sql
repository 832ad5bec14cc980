-- uses: landed
SELECT country,
  CAST(sum(CASE WHEN revenue IS NOT NULL AND quantity IS NOT NULL THEN revenue END) AS DOUBLE)
    / nullif(sum(CASE WHEN revenue IS NOT NULL AND quantity IS NOT NULL THEN quantity END), 0) AS avg_price
FROM landed GROUP BY country
