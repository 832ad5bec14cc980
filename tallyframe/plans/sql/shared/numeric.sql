numeric_split AS (
  SELECT file_name, line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM numeric_lines
),
numeric_class AS (
  SELECT *, CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS fields FROM numeric_split
),
numeric_status AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
                 WHEN len(fields) = 0 THEN 'no_fields'
                 WHEN len(list_filter(fields, lambda f: f = '')) > 0 THEN 'empty_field'
                 WHEN len(list_filter(fields, lambda f: NOT regexp_full_match(f, '([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)'))) > 0 THEN 'not_a_number'
                 ELSE 'good' END AS status
  FROM numeric_class
),
numeric_cells AS (
  SELECT file_name, line_no, CAST(unnest(generate_series(1, len(fields))) AS INTEGER) AS column_index, unnest(fields) AS t
  FROM numeric_status WHERE status = 'good'
),
cells AS (
  SELECT file_name, line_no, column_index, CAST(t AS DOUBLE) AS v, CAST(t AS FLOAT) AS f FROM numeric_cells
)
