-- uses: reports
, pos AS (SELECT product, country, CASE WHEN avg_price > 0 THEN avg_price END AS p FROM reported)
SELECT product, CASE WHEN p IS NOT NULL THEN country ELSE '' END AS country, coalesce(p, 0.0) AS avg_price FROM pos
QUALIFY row_number() OVER (PARTITION BY product ORDER BY p DESC NULLS LAST, country) = 1
