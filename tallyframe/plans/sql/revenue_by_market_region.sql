-- uses: cur
SELECT m.market_region, CAST(sum(c.revenue) AS DECIMAL(28,2)) AS total_revenue, count(DISTINCT c.retailer_country) AS countries
FROM cur c LEFT JOIN retail_markets m ON c.retailer_country = m.country WHERE c.revenue IS NOT NULL GROUP BY m.market_region
