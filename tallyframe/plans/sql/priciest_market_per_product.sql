-- uses: landed
, prices AS (
  SELECT country, product,
    CAST(sum(CASE WHEN revenue IS NOT NULL AND quantity IS NOT NULL THEN revenue END) AS DOUBLE)
      / nullif(sum(CASE WHEN revenue IS NOT NULL AND quantity IS NOT NULL THEN quantity END), 0) AS avg_price
  FROM landed GROUP BY country, product)
SELECT product, CASE WHEN avg_price IS NOT NULL THEN country END AS country, avg_price FROM prices
QUALIFY row_number() OVER (PARTITION BY product ORDER BY avg_price DESC NULLS LAST, country) = 1
