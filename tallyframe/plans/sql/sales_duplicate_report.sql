SELECT record_id, count(*) AS copies, max(source_file) AS source_file, max(loaded_at) AS loaded_at FROM retail_sales GROUP BY record_id HAVING count(*) > 1
