-- uses: drop_files
SELECT file_name, lower(file_name[:3]) AS dataset, file_date, size_bytes
FROM drop_files
WHERE starts_with(file_name, 'UDC_Details_') AND NOT regexp_matches(file_name, '20251231|2026010[1-6]')
   OR starts_with(file_name, 'MNP_') AND DATE '2026-01-06' - file_date > 30
