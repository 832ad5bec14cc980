cur AS (
  SELECT * FROM retail_sales
  QUALIFY row_number() OVER (
    PARTITION BY retailer_country, order_method_type, retailer_type, product, quarter
    ORDER BY loaded_at DESC, record_id DESC) = 1
)
