-- uses: export_records
SELECT * REPLACE (coalesce(cdrtime, DATE '2026-01-04') AS cdrtime)
FROM export_records
WHERE source_file LIKE '%20260104%'
