call_parts AS (
  SELECT file_name, line_no, string_split(line, ',') AS p FROM campaign_lines
),
call_typed AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS call_id,
    translate(regexp_replace(regexp_replace(p[2], '^ +| +$', '', 'g'), '(?s)^''(.*)''$', '\1'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact,
    translate(regexp_replace(regexp_replace(p[3], '^ +| +$', '', 'g'), '(?s)^''(.*)''$', '\1'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS month,
    translate(regexp_replace(regexp_replace(p[4], '^ +| +$', '', 'g'), '(?s)^''(.*)''$', '\1'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS day_of_week,
    CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS INTEGER) END AS duration,
    CASE WHEN regexp_full_match(p[6], '-?[0-9]+') THEN TRY_CAST(p[6] AS INTEGER) END AS campaign,
    CASE WHEN regexp_full_match(p[7], '-?[0-9]+') THEN TRY_CAST(p[7] AS INTEGER) END AS pdays,
    CASE WHEN regexp_full_match(p[8], '-?[0-9]+') THEN TRY_CAST(p[8] AS INTEGER) END AS previous,
    translate(regexp_replace(regexp_replace(p[9], '^ +| +$', '', 'g'), '(?s)^''(.*)''$', '\1'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS poutcome,
    translate(regexp_replace(regexp_replace(p[10], '^ +| +$', '', 'g'), '(?s)^''(.*)''$', '\1'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS default_status,
    CASE WHEN p[11] IN ('0', '1') THEN CAST(p[11] AS INTEGER) END AS subscribed
  FROM call_parts WHERE len(p) = 11 AND p[1] <> 'id'
),
calls AS (
  SELECT call_id, contact, month, day_of_week, duration, campaign, pdays, previous, poutcome, default_status, subscribed
  FROM call_typed
  WHERE call_id IS NOT NULL AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL
    AND previous IS NOT NULL AND subscribed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY file_name, line_no) = 1
)
