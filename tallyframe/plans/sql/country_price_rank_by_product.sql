-- uses: cur
, prices AS (SELECT product, retailer_country, CAST(sum(revenue) AS DOUBLE) / nullif(sum(quantity), 0) AS avg_price
  FROM cur WHERE revenue IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) AND retailer_country IS NOT NULL AND product IS NOT NULL
  GROUP BY ALL HAVING CAST(sum(revenue) AS DOUBLE) / nullif(sum(quantity), 0) IS NOT NULL)
SELECT product, retailer_country, avg_price, CAST(dense_rank() OVER (PARTITION BY product ORDER BY avg_price DESC) AS INTEGER) AS price_rank FROM prices
