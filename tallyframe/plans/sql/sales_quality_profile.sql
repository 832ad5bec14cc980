SELECT 'record_id' AS column_name, count(*) AS rows, count(*) - count(record_id) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT record_id) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'retailer_country' AS column_name, count(*) AS rows, count(*) - count(retailer_country) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT retailer_country) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'order_method_type' AS column_name, count(*) AS rows, count(*) - count(order_method_type) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT order_method_type) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'retailer_type' AS column_name, count(*) AS rows, count(*) - count(retailer_type) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT retailer_type) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'product_line' AS column_name, count(*) AS rows, count(*) - count(product_line) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT product_line) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'product_type' AS column_name, count(*) AS rows, count(*) - count(product_type) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT product_type) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'product' AS column_name, count(*) AS rows, count(*) - count(product) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT product) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'year' AS column_name, count(*) AS rows, count(*) - count(year) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT year) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'quarter' AS column_name, count(*) AS rows, count(*) - count(quarter) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT quarter) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'revenue' AS column_name, count(*) AS rows, count(*) - count(revenue) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT revenue) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, CAST(count(*) FILTER (WHERE isnan(quantity)) AS BIGINT) AS nans, count(DISTINCT CASE WHEN isnan(quantity) THEN 'NaN'::DOUBLE ELSE quantity + 0.0 END) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'gross_margin' AS column_name, count(*) AS rows, count(*) - count(gross_margin) AS nulls, CAST(count(*) FILTER (WHERE isnan(gross_margin)) AS BIGINT) AS nans, count(DISTINCT CASE WHEN isnan(gross_margin) THEN 'NaN'::DOUBLE ELSE gross_margin + 0.0 END) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS rows, count(*) - count(source_file) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT source_file) AS distinct_values FROM retail_sales
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS rows, count(*) - count(loaded_at) AS nulls, CAST(0 AS BIGINT) AS nans, count(DISTINCT loaded_at) AS distinct_values FROM retail_sales
