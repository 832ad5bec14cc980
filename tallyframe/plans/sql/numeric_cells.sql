-- uses: numeric
SELECT file_name, line_no, column_index, v AS value FROM cells
