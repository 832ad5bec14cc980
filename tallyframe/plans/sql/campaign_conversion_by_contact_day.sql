-- uses: calls
SELECT contact, day_of_week, count(*) AS calls, CAST(sum(subscribed) AS BIGINT) AS subscribed, sum(subscribed) / count(*) AS rate FROM calls GROUP BY ALL
