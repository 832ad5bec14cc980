named AS (SELECT s.*, coalesce((SELECT min(struct_pack(other := m.country <> s.retailer_country, country := m.country, region := m.market_region))
    FROM retail_markets m WHERE lower(trim(m.country, ' ')) = lower(trim(s.retailer_country, ' '))),
    struct_pack(other := true, country := s.retailer_country, region := NULL)) AS m
  FROM retail_sales s WHERE regexp_full_match(quarter, 'Q[1-4] [0-9]{4}')),
latest AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY m.country, order_method_type, retailer_type, product, quarter
  ORDER BY loaded_at DESC, record_id DESC) = 1)
SELECT record_id, m.country AS country, m.region AS market_region, order_method_type, retailer_type, coalesce(c.product_line, l.product_line) AS product_line,
  coalesce(c.product_type, l.product_type) AS product_type, l.product, quarter,
  make_date(CAST(substring(quarter, 4) AS INTEGER), CAST(substring(quarter, 2, 1) AS INTEGER) * 3 - 2, 1) AS quarter_start, revenue, quantity, gross_margin, loaded_at
FROM latest l LEFT JOIN product_catalog c ON c.product = l.product
