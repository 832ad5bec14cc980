-- uses: cur
, p AS (SELECT product, sum(revenue) AS total FROM cur WHERE revenue IS NOT NULL AND product IS NOT NULL GROUP BY product),
r AS (SELECT product, total, row_number() OVER (ORDER BY total DESC, product) AS rank,
        sum(total) OVER (ORDER BY total DESC, product ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(total) OVER () AS t FROM p)
SELECT CAST(rank AS INTEGER) AS rank, product, CAST(total AS DECIMAL(28,2)) AS total_revenue, CAST(running AS DOUBLE) / CAST(t AS DOUBLE) AS cumulative_share
FROM r WHERE t > 0 AND CAST(running - total AS DOUBLE) / CAST(t AS DOUBLE) < 0.8
