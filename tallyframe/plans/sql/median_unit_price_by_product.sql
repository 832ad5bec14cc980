-- uses: cur
, units AS (SELECT record_id, product, CAST(revenue AS DOUBLE) / quantity AS unit_price FROM cur
  WHERE product IS NOT NULL AND revenue IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) AND quantity <> 0)
SELECT product, count(*) AS records, median(unit_price) AS median_unit_price FROM units GROUP BY product
