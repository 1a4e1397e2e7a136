SELECT coalesce(cdrtime::VARCHAR, 'all') AS data_date,
       count(*) AS records,
       count(DISTINCT msisdn) AS subscribers,
       count(DISTINCT msisdn) FILTER (tick = '215') AS volte_users,
       count(DISTINCT msisdn) FILTER (epsaccessrestriction = '0') AS vowifi_users,
       count(DISTINCT source_file) AS files,
       count(DISTINCT cdrtime) AS dates
FROM udc_snapshots
GROUP BY ROLLUP (cdrtime)
