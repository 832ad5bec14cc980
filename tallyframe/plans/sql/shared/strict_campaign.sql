strict_campaign AS (
  SELECT file_name, line_no, line, p[3] AS month,
    CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS duration,
    CASE WHEN line = '' THEN 'blank'
         WHEN p[1] = 'id' THEN 'header'
         WHEN len(p) < 5 THEN 'short'
         WHEN NOT regexp_full_match(p[5], '-?[0-9]+') OR TRY_CAST(p[5] AS INTEGER) IS NULL THEN 'bad_duration' END AS reason
  FROM (SELECT *, string_split(line, ',') AS p FROM campaign_lines)
)
