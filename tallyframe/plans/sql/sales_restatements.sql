recs AS (SELECT DISTINCT ON (record_id) * FROM retail_sales)
SELECT retailer_country, order_method_type, retailer_type, product, quarter, count(*) AS versions,
  arg_min_null(revenue, (loaded_at, record_id)) AS first_revenue, arg_max_null(revenue, (loaded_at, record_id)) AS latest_revenue,
  CAST(arg_max_null(revenue, (loaded_at, record_id)) - arg_min_null(revenue, (loaded_at, record_id)) AS DECIMAL(19,2)) AS revenue_change
FROM recs GROUP BY ALL HAVING count(*) >= 2
