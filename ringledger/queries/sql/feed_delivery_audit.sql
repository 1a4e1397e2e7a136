-- uses: drop_files
WITH due AS (
    SELECT feed, DATE '2026-01-04' - unnest(range(days + 1))::INT AS data_date
    FROM (VALUES ('UDC_Details_31', 7), ('UDC_Details_32', 7), ('MNP_31', 30), ('MNP_32', 30))
         AS feeds (feed, days)
), loaded AS (
    SELECT feed, data_date, count(source_file) AS records,
           (max(processing_time)::DATE - data_date)::INT AS days_late,
           list(DISTINCT source_file) AS files
    FROM due
    LEFT JOIN (SELECT 'UDC' AS store, cdrtime AS day, source_file, processing_time FROM udc_snapshots
               UNION ALL SELECT 'MNP', mnp_date, source_file, processing_time FROM mnp_details)
      ON day = data_date AND store = feed[:3] AND starts_with(source_file, feed || '_')
    GROUP BY feed, data_date
), counted AS (
    SELECT *, (SELECT count(*) FROM drop_files
               WHERE file_kind <> 'OTHER' AND starts_with(file_name, feed || '_')
                 AND file_date = data_date AND NOT list_contains(files, file_name)) AS waiting_files
    FROM loaded
)
SELECT feed, data_date,
       CASE WHEN records > 0 THEN 'loaded' WHEN waiting_files > 0 THEN 'waiting' ELSE 'missing' END
           AS status,
       records, days_late, waiting_files
FROM counted
