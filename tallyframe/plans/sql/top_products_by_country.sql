-- uses: cur
, p AS (SELECT retailer_country, product, sum(revenue) AS total FROM cur WHERE revenue IS NOT NULL AND retailer_country IS NOT NULL AND product IS NOT NULL GROUP BY ALL)
SELECT retailer_country, CAST(row_number() OVER (PARTITION BY retailer_country ORDER BY total DESC, product) AS INTEGER) AS rank, product,
  CAST(total AS DECIMAL(28,2)) AS total_revenue FROM p QUALIFY rank <= 5
