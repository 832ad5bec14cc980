-- uses: cur
SELECT record_id, retailer_country, order_method_type, retailer_type, product_line, product_type, product, year, quarter, revenue, quantity, gross_margin, source_file, loaded_at FROM cur
