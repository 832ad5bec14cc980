-- uses: reports
SELECT * FROM parsed_reports
