-- uses: calls
SELECT CAST(CASE WHEN campaign >= 10 THEN 10 ELSE campaign END AS INTEGER) AS calls_band, count(*) AS calls, CAST(sum(subscribed) AS BIGINT) AS subscribed, sum(subscribed) / count(*) AS rate FROM calls WHERE campaign >= 1 GROUP BY 1
