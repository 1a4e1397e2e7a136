-- uses: udc_ingest_day, porting_exports
WITH served AS (
    SELECT count(*) AS udc_records,
           count(DISTINCT msisdn) AS udc_subscribers,
           count(DISTINCT cdrtime) AS udc_dates,
           count(DISTINCT msisdn) FILTER (tick = '215') AS volte_users,
           count(DISTINCT msisdn) FILTER (epsaccessrestriction = '0') AS vowifi_users
    FROM udc_ingest_day
), ported AS (
    SELECT count(*) AS mnp_records,
           count(DISTINCT mnp_date) AS mnp_dates,
           count(*) FILTER (nprefix = 'QPM') AS mnp_qpm,
           count(*) FILTER (nprefix = 'QPI') AS mnp_qpi,
           count(*) FILTER (nprefix = 'QPE') AS mnp_qpe,
           count(*) FILTER (nprefix = 'QPQ') AS mnp_qpq
    FROM porting_exports
)
FROM (UNPIVOT served ON COLUMNS(*) INTO NAME metric VALUE amount)
UNION ALL
FROM (UNPIVOT ported ON COLUMNS(*) INTO NAME metric VALUE amount)
