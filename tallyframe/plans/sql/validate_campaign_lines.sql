-- uses: strict_campaign
SELECT file_name, line_no, line, reason FROM strict_campaign WHERE reason IS NOT NULL
