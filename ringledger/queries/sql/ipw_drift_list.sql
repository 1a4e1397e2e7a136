-- uses: drift_cases
SELECT msisdn, coalesce(tick, 'Not in UDC') AS udc_tick, if(in_sipw, 'Y', 'N') AS sipw,
       if(in_kipw, 'Y', 'N') AS kipw, if(in_yipw, 'Y', 'N') AS yipw
FROM drift_cases
WHERE cdrtime = (SELECT max(cdrtime) FROM udc_snapshots)
