-- uses: cur
, q AS (SELECT retailer_country, quarter, sum(revenue) AS qr FROM cur WHERE revenue IS NOT NULL AND regexp_full_match(quarter, 'Q[1-4] [0-9]{4}') GROUP BY ALL)
SELECT retailer_country, quarter, CAST(qr AS DECIMAL(28,2)) AS quarter_revenue,
  CAST(sum(qr) OVER (PARTITION BY retailer_country ORDER BY substring(quarter, 4, 4), substring(quarter, 2, 1) ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue FROM q
