records AS (SELECT DISTINCT ON (record_id) *, date_trunc('quarter', loaded_at) + INTERVAL 3 MONTH AS loaded_by
    FROM retail_sales WHERE regexp_full_match(quarter, 'Q[1-4] [0-9]{4}')),
dates AS (SELECT DISTINCT quarter AS q, loaded_by AS known_at FROM records),
known AS (SELECT known_at, r.* FROM dates JOIN records r ON r.quarter = q AND r.loaded_by <= known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, retailer_country, order_method_type, retailer_type, product, quarter
    ORDER BY loaded_at DESC, record_id DESC) = 1),
totals AS (SELECT quarter, known_at, count(*) AS records, sum(revenue) AS total_revenue FROM known GROUP BY ALL)
SELECT *, total_revenue - lag(total_revenue) OVER (PARTITION BY quarter ORDER BY known_at) AS revenue_change FROM totals
