-- uses: cur
, pair AS (SELECT retailer_country, order_method_type, sum(revenue) AS revenue FROM cur WHERE revenue IS NOT NULL GROUP BY ALL)
SELECT retailer_country, order_method_type, CAST(revenue AS DECIMAL(28,2)) AS revenue,
  CAST(sum(revenue) OVER (PARTITION BY retailer_country) AS DECIMAL(28,2)) AS country_revenue,
  CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY retailer_country) AS DOUBLE), 0) AS share FROM pair
