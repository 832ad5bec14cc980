recs AS (SELECT DISTINCT ON (record_id) record_id, product, product_line, product_type FROM retail_sales)
SELECT r.record_id, r.product, r.product_line, r.product_type, c.product_line AS catalog_line, c.product_type AS catalog_type,
  CASE WHEN r.product IS NULL THEN 'missing_product' WHEN c.product IS NULL THEN 'unknown_product'
       WHEN r.product_line IS NULL OR r.product_line <> c.product_line THEN 'line_mismatch'
       WHEN r.product_type IS NULL OR r.product_type <> c.product_type THEN 'type_mismatch' END AS issue
FROM recs r LEFT JOIN product_catalog c ON r.product = c.product
WHERE r.product IS NULL OR c.product IS NULL OR r.product_line IS NULL OR r.product_line <> c.product_line
   OR r.product_type IS NULL OR r.product_type <> c.product_type
