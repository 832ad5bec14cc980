-- uses: cur
, y AS (SELECT retailer_country, year, sum(revenue) AS total FROM cur WHERE revenue IS NOT NULL AND regexp_full_match(year, '[0-9]{4}') GROUP BY ALL)
SELECT a.retailer_country, a.year, CAST(a.total AS DECIMAL(28,2)) AS total_revenue, CAST(b.total AS DECIMAL(28,2)) AS prior_revenue,
  CASE WHEN b.total IS NOT NULL AND b.total <> 0 THEN CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.retailer_country IS NOT DISTINCT FROM b.retailer_country AND CAST(a.year AS INTEGER) - 1 = CAST(b.year AS INTEGER)
