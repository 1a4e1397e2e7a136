-- uses: udc_ingest_day, porting_exports
WITH batch_lake AS (
    SELECT * EXCLUDE (processing_time) FROM udc_snapshots ANTI JOIN udc_ingest_day USING (cdrtime)
    UNION ALL BY NAME FROM udc_ingest_day
), lake AS MATERIALIZED (
    FROM batch_lake ANTI JOIN drop_files
      ON file_kind = 'UDC' AND source_file = file_name
     AND cdrtime = coalesce(file_date, DATE '2026-01-04')
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(cdrtime, DATE '2026-01-04') AS cdrtime) FROM export_records
), details AS (
    FROM mnp_details ANTI JOIN drop_files
      ON file_kind = 'MNP' AND size_bytes >= 100 AND source_file = file_name AND mnp_date = file_date
    UNION ALL BY NAME FROM porting_exports
), profiles AS (
    SELECT mscid, cdrtime, dense_rank() OVER (ORDER BY cdrtime) AS day_no,
           max([coalesce(cell, '') FOR cell IN
                [msisdn, imsi, tick, pdpcp, epsprofileid, epsindmappingcontextid]]) AS profile
    FROM lake
    GROUP BY mscid, cdrtime
), stored (dataset, data_date, source_file, msisdn) AS (
    SELECT 'udc', cdrtime, source_file, msisdn FROM lake
    UNION ALL SELECT 'mnp', mnp_date, source_file, msisdn FROM details
    UNION ALL SELECT 'history', cdrtime, '', profile[1] FROM profiles
    QUALIFY (profile, day_no - 1) IS DISTINCT FROM
            lag((profile, day_no)) OVER (PARTITION BY mscid ORDER BY cdrtime)
)
SELECT dataset, data_date, source_file, count(*) AS records, count(DISTINCT msisdn) AS numbers
FROM stored
GROUP BY ALL
