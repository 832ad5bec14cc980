-- uses: cur
SELECT retailer_country, quarter, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
  coalesce(sum(CASE WHEN NOT isnan(quantity) THEN quantity END), 0.0) AS total_quantity FROM cur WHERE revenue IS NOT NULL GROUP BY ALL
