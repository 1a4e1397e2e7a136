-- uses: udc_ingest_day, mnp_gap_fill
WITH stored (dataset, data_date, msisdn, source_file) AS (
    SELECT 'udc', cdrtime, msisdn, source_file
    FROM udc_snapshots
    WHERE cdrtime >= DATE '2025-12-28' AND cdrtime NOT IN (SELECT cdrtime FROM udc_ingest_day)
    UNION ALL SELECT 'udc', cdrtime, msisdn, source_file FROM udc_ingest_day
    UNION ALL SELECT 'mnp', mnp_date, msisdn, source_file FROM mnp_details
    UNION ALL SELECT 'mnp', mnp_date, msisdn, source_file FROM mnp_gap_fill
)
SELECT dataset, data_date, count(*) AS records, count(DISTINCT msisdn) AS numbers,
       count(DISTINCT source_file) AS files
FROM stored
WHERE dataset = 'udc' OR data_date >= DATE '2025-12-05'
GROUP BY ALL
