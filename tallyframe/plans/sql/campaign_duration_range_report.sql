-- uses: strict_campaign
, ranges AS (SELECT month, min(duration) AS lo, max(duration) AS hi FROM strict_campaign WHERE reason IS NULL GROUP BY month)
SELECT row_number() OVER (ORDER BY line) AS line_no, line
FROM (SELECT coalesce(month, '') || chr(9) || CAST(lo AS VARCHAR) || chr(9) || CAST(hi AS VARCHAR) AS line FROM ranges)
