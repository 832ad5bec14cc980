-- uses: numeric
, fin AS (SELECT column_index, CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS x FROM cells)
SELECT column_index, count(x) AS n, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev FROM fin GROUP BY column_index
