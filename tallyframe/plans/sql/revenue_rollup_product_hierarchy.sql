-- uses: cur
SELECT CAST(3 - grouping(product_line) - grouping(product_type) - grouping(product) AS INTEGER) AS level,
  product_line, product_type, product, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM cur WHERE revenue IS NOT NULL GROUP BY ROLLUP (product_line, product_type, product)
