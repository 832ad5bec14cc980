-- uses: numeric
SELECT file_name, line_no, line, status AS reason FROM numeric_status WHERE status IN ('blank', 'empty_field', 'not_a_number')
