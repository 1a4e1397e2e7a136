SELECT 'udc' AS dataset, cdrtime AS data_date, count(*) AS rows_before,
       count(*) FILTER (cdrtime >= DATE '2025-12-28') AS rows_after
FROM udc_snapshots
GROUP BY cdrtime
UNION ALL
SELECT 'mnp', mnp_date, count(*), count(*) FILTER (mnp_date >= DATE '2025-12-05')
FROM mnp_details
GROUP BY mnp_date
