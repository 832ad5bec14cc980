report_keys AS (
  SELECT report_file, line_no, line,
         position(chr(9) IN line) > 0 AS has_tab,
         regexp_extract(line, '(?s)^(.*)\t[^\t]*$', 1) AS k,
         regexp_extract(line, '(?s)^.*\t([^\t]*)$', 1) AS price_text
  FROM price_reports
),
report_body AS (
  SELECT *, ends_with(k, ',') AS comma,
         CASE WHEN ends_with(k, ',') THEN left(k, length(k) - 1) ELSE k END AS body,
         CASE WHEN ends_with(k, ',') THEN ', ' ELSE ' - ' END AS sep
  FROM report_keys
),
parsed_reports AS (
  SELECT report_file, line_no,
         has_tab AND strpos(body, sep) > 0 AS parsed,
         CASE WHEN has_tab AND strpos(body, sep) > 0 THEN CASE WHEN comma THEN 'comma' ELSE 'dash' END END AS layout,
         CASE WHEN has_tab AND strpos(body, sep) > 0 THEN left(body, strpos(body, sep) - 1) END AS country,
         CASE WHEN has_tab AND strpos(body, sep) > 0 THEN substring(body, strpos(body, sep) + length(sep)) END AS product,
         CASE WHEN has_tab AND strpos(body, sep) > 0 AND regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(price_text AS DOUBLE) END AS avg_price
  FROM report_body
),
reported AS (SELECT * FROM parsed_reports WHERE parsed)
