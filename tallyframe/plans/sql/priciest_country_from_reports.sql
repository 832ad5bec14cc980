-- uses: reports
SELECT product, CASE WHEN avg_price IS NOT NULL THEN country END AS country, avg_price FROM reported
QUALIFY row_number() OVER (PARTITION BY product ORDER BY avg_price DESC NULLS LAST, country) = 1
