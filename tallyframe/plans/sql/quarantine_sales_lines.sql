-- uses: landed
SELECT file_name, line_no, line,
  CASE WHEN clean = '' THEN 'blank'
       WHEN len(fields) <> 11 THEN 'field_count'
       WHEN NOT regexp_full_match(fields[9], '-?[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(fields[9] AS DECIMAL(18,2)) IS NULL
         OR NOT regexp_full_match(fields[10], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number' END AS reason
FROM landed_split
WHERE clean = '' OR len(fields) <> 11
   OR NOT regexp_full_match(fields[9], '-?[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(fields[9] AS DECIMAL(18,2)) IS NULL
   OR NOT regexp_full_match(fields[10], '-?[0-9]+(\.[0-9]+)?')
