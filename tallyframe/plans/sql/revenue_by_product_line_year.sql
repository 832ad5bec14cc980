-- uses: cur
SELECT product_line, year, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS rows FROM cur WHERE revenue IS NOT NULL GROUP BY ALL
