-- uses: landed
SELECT file_name, line_no, country, order_method, retailer_type, product_line, product_type, product, year, quarter, revenue, quantity, gross_margin FROM landed
