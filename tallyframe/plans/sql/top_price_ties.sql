-- uses: reports
, top AS (SELECT product, max(avg_price) AS top_price FROM reported WHERE avg_price IS NOT NULL GROUP BY product)
SELECT r.product, t.top_price, count(DISTINCT r.country) AS countries, list_sort(list(DISTINCT r.country)) AS country_list
FROM reported r JOIN top t ON r.product = t.product AND r.avg_price = t.top_price GROUP BY ALL HAVING count(DISTINCT r.country) >= 2
