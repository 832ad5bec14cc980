-- uses: cur, landed
, candidates AS (
  SELECT retailer_country, order_method_type, retailer_type, product, quarter, product_line, product_type, year,
         revenue, quantity, gross_margin, loaded_at::TIMESTAMP AS version_at, 'table' AS origin, 0 AS origin_rank,
         record_id, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no
  FROM cur
  UNION ALL
  SELECT country, order_method, retailer_type, product, quarter, product_line, product_type, year,
         revenue, quantity, gross_margin, arrived_at::TIMESTAMP, 'landing', 1, NULL::BIGINT, file_name, line_no
  FROM landed)
SELECT retailer_country, order_method_type, retailer_type, product, quarter, product_line, product_type, year,
       revenue, quantity, gross_margin, version_at, origin, record_id, file_name, line_no
FROM candidates
QUALIFY row_number() OVER (
  PARTITION BY retailer_country, order_method_type, retailer_type, product, quarter
  ORDER BY version_at DESC, origin_rank DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST) = 1
