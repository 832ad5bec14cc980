-- uses: calls
SELECT poutcome, count(*) AS calls, CAST(sum(subscribed) AS BIGINT) AS subscribed, sum(subscribed) / count(*) AS rate,
  avg(CASE WHEN pdays <> 999 THEN pdays END) AS mean_pdays
FROM calls GROUP BY poutcome
