-- uses: strict_campaign
SELECT month, min(duration) AS min_duration, max(duration) AS max_duration FROM strict_campaign WHERE reason IS NULL GROUP BY month
