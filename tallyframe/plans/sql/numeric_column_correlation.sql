-- uses: numeric
, wide AS (SELECT file_name, line_no,
    max(CASE WHEN column_index = 1 AND NOT isnan(v) AND NOT isinf(v) THEN v END) AS c1, max(CASE WHEN column_index = 2 AND NOT isnan(v) AND NOT isinf(v) THEN v END) AS c2,
    max(CASE WHEN column_index = 3 AND NOT isnan(v) AND NOT isinf(v) THEN v END) AS c3, max(CASE WHEN column_index = 4 AND NOT isnan(v) AND NOT isinf(v) THEN v END) AS c4,
    max(CASE WHEN column_index = 5 AND NOT isnan(v) AND NOT isinf(v) THEN v END) AS c5 FROM cells GROUP BY ALL),
pairs AS (SELECT i, j, CASE i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 END AS x,
    CASE j WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 END AS y
  FROM wide, (SELECT a.i, b.j FROM range(1, 6) a(i), range(1, 6) b(j) WHERE a.i < b.j) ij)
SELECT CAST(i AS INTEGER) AS column_i, CAST(j AS INTEGER) AS column_j, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 AND var_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_samp(y) FILTER (WHERE x IS NOT NULL) > 0
       THEN corr(y, x) END AS correlation
FROM pairs GROUP BY i, j
