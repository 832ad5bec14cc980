-- uses: cur
SELECT grouping(order_method_type) = 0 AS grouped_method, grouping(retailer_type) = 0 AS grouped_retailer,
  order_method_type, retailer_type, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, count(*) AS rows
FROM cur WHERE revenue IS NOT NULL GROUP BY CUBE (order_method_type, retailer_type)
