-- uses: landed
SELECT country, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue FROM landed WHERE revenue IS NOT NULL GROUP BY country
