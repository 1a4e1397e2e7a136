-- uses: export_records
WITH lake AS (
    SELECT * EXCLUDE (processing_time)
    FROM udc_snapshots
    WHERE cdrtime NOT IN (
        SELECT coalesce(file_date, DATE '2026-01-05') FROM drop_files WHERE file_kind = 'UDC')
    UNION ALL
    SELECT * REPLACE (coalesce(cdrtime, DATE '2026-01-05') AS cdrtime) FROM export_records
), cells AS (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (mscid, cdrtime, source_file))) AS cells FROM lake
)
SELECT cdrtime, source_file, count(*) AS records, count(DISTINCT msisdn) AS numbers,
       count(*) FILTER (tick = '215') AS volte_rows,
       sum(len([cell FOR cell IN cells IF cell <> '']))::BIGINT AS filled_values
FROM cells
GROUP BY ALL
