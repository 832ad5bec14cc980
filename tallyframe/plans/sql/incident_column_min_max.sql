SELECT 'aboard' AS column_name, min(aboard) AS min_value, max(aboard) AS max_value FROM incident_reports
UNION ALL SELECT 'fatalities', min(fatalities), max(fatalities) FROM incident_reports
UNION ALL SELECT 'ground', min(ground), max(ground) FROM incident_reports
