recs AS (SELECT DISTINCT ON (record_id) record_id, quarter, loaded_at FROM retail_sales),
q AS (SELECT *, make_date(CAST(substring(quarter, 4, 4) AS INTEGER), (CAST(substring(quarter, 2, 1) AS INTEGER) - 1) * 3 + 1, 1) + INTERVAL 3 MONTH AS close_day
      FROM recs WHERE regexp_full_match(quarter, 'Q[1-4] [0-9]{4}'))
SELECT record_id, quarter, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(close_day AS DATE)::TIMESTAMP)) / 86400000000.0) AS INTEGER) AS days_late
FROM q WHERE floor((epoch_us(loaded_at) - epoch_us(CAST(close_day AS DATE)::TIMESTAMP)) / 86400000000.0) > 90
