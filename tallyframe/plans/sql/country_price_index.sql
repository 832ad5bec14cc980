-- uses: cur
, rows_ AS (SELECT * FROM cur WHERE retailer_country IS NOT NULL AND product IS NOT NULL AND revenue IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)),
g AS (SELECT product, CAST(sum(revenue) AS DOUBLE) / sum(quantity) AS gp FROM rows_ GROUP BY product HAVING sum(quantity) <> 0)
SELECT retailer_country, CAST(sum(revenue) AS DOUBLE) / nullif(sum(gp * quantity), 0) AS price_index FROM rows_ JOIN g USING (product) GROUP BY retailer_country
