-- uses: landed
SELECT country, avg(CASE WHEN revenue IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0
  THEN CAST(revenue AS DOUBLE) / quantity END) AS avg_price FROM landed GROUP BY country
