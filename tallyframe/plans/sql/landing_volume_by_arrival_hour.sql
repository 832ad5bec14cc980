SELECT time_bucket(INTERVAL 1 HOUR, arrived_at::TIMESTAMP) AS window_start, count(*) AS lines, count(DISTINCT file_name) AS files
FROM sales_landing GROUP BY 1
