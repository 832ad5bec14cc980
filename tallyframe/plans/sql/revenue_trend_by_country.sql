-- uses: cur
, pts AS (SELECT retailer_country, quarter, CAST(sum(revenue) AS DOUBLE) AS y,
    CAST(4 * (CAST(substring(quarter, 4, 4) AS INTEGER) - 2012) + CAST(substring(quarter, 2, 1) AS INTEGER) - 1 AS DOUBLE) AS t
  FROM cur WHERE revenue IS NOT NULL AND retailer_country IS NOT NULL AND regexp_full_match(quarter, 'Q[1-4] [0-9]{4}') GROUP BY ALL)
SELECT retailer_country, count(*) AS quarters,
  CASE WHEN count(DISTINCT t) >= 2 THEN regr_slope(y, t) END AS slope, CASE WHEN count(DISTINCT t) >= 2 THEN regr_intercept(y, t) END AS intercept
FROM pts GROUP BY retailer_country
