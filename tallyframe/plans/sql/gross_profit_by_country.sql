-- uses: cur
SELECT retailer_country, sum(CAST(revenue AS DOUBLE) * gross_margin) AS gross_profit, CAST(sum(revenue) AS DECIMAL(28,2)) AS margin_revenue,
  sum(CAST(revenue AS DOUBLE) * gross_margin) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin_rate
FROM cur WHERE revenue IS NOT NULL AND gross_margin IS NOT NULL AND NOT isnan(gross_margin) GROUP BY ALL
