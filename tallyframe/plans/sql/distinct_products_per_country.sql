-- uses: cur
SELECT retailer_country, count(DISTINCT product) AS products FROM cur WHERE product IS NOT NULL GROUP BY retailer_country
