-- uses: calls
SELECT CAST(floor(duration / 60) AS INTEGER) AS bucket, count(*) AS calls, CAST(sum(subscribed) AS BIGINT) AS subscribed, sum(subscribed) / count(*) AS rate FROM calls WHERE duration >= 0 GROUP BY 1
