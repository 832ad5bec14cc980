-- uses: cur
, y AS (SELECT retailer_country, product, CAST(year AS INTEGER) AS y, sum(revenue) AS r, sum(quantity) AS q FROM cur
  WHERE retailer_country IS NOT NULL AND product IS NOT NULL AND revenue IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)
    AND regexp_full_match(year, '[0-9]{4}') GROUP BY ALL),
years AS (SELECT DISTINCT a.retailer_country, a.y FROM y a JOIN y b ON a.retailer_country = b.retailer_country AND a.y = b.y + 1),
sold AS (SELECT DISTINCT years.*, product FROM years JOIN y ON y.retailer_country = years.retailer_country AND y.y IN (years.y, years.y - 1)),
pairs AS (SELECT s.*, a.r AS r1, a.q AS q1, b.r AS r0, b.q AS q0, coalesce(a.q <> 0 AND b.q <> 0, false) AS same FROM sold s
  LEFT JOIN y a ON a.retailer_country = s.retailer_country AND a.product = s.product AND a.y = s.y
  LEFT JOIN y b ON b.retailer_country = s.retailer_country AND b.product = s.product AND b.y = s.y - 1)
SELECT retailer_country, y AS year, sum(coalesce(r1, 0) - coalesce(r0, 0)) AS revenue_change,
  coalesce(sum((r1 / q1 - r0 / q0) * q1) FILTER (same), 0) AS price_effect, coalesce(sum((q1 - q0) * r0 / q0) FILTER (same), 0) AS volume_effect,
  CAST(coalesce(sum(coalesce(r1, 0) - coalesce(r0, 0)) FILTER (NOT same), 0) AS DOUBLE) AS range_effect
FROM pairs GROUP BY ALL
