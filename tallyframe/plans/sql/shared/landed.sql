landed_dedup AS (
  SELECT file_name, line_no, arg_max(line, arrived_at) AS line, max(arrived_at) AS arrived_at
  FROM sales_landing GROUP BY file_name, line_no
),
landed_clean AS (
  SELECT file_name, line_no, line, arrived_at,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
  FROM landed_dedup
),
landed_split AS (
  SELECT *, list_transform(
           regexp_extract_all(clean || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda f: CASE WHEN regexp_full_match(f, '(?s)"(?:[^"]|"")*"') THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END
         ) AS fields
  FROM landed_clean
  WHERE clean <> 'Retailer country,Order method type,Retailer type,Product line,Product type,Product,Year,Quarter,Revenue,Quantity,Gross margin'
),
landed AS (
  SELECT file_name, line_no, arrived_at,
         fields[1] AS country, fields[2] AS order_method, fields[3] AS retailer_type, fields[4] AS product_line,
         fields[5] AS product_type, fields[6] AS product, fields[7] AS year, fields[8] AS quarter,
         CASE WHEN regexp_full_match(fields[9], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(fields[9] AS DECIMAL(18,2)) END AS revenue,
         CASE WHEN regexp_full_match(fields[10], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[10] AS DOUBLE) END AS quantity,
         CASE WHEN regexp_full_match(fields[11], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fields[11] AS DOUBLE) END AS gross_margin
  FROM landed_split WHERE len(fields) = 11
)
