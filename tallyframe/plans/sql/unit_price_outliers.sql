-- uses: cur
, units AS (SELECT record_id, product, CAST(revenue AS DOUBLE) / quantity AS unit_price FROM cur
  WHERE product IS NOT NULL AND revenue IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) AND quantity <> 0)
, f AS (SELECT product, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM units GROUP BY product)
SELECT record_id, product, unit_price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM units JOIN f USING (product)
WHERE unit_price < q1 - 1.5 * (q3 - q1) OR unit_price > q3 + 1.5 * (q3 - q1)
