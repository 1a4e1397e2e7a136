-- uses: latest_day, latest_run
SELECT msisdn, nprefix, in_udc, in_ipw,
       if(msisdn LIKE '2011%', 'ported_out_still_active', 'ported_in_not_provisioned') AS finding
FROM (SELECT msisdn, max(nprefix) AS nprefix,
             msisdn IN (SELECT msisdn FROM latest_day) AS in_udc,
             msisdn IN (SELECT msisdn FROM latest_run WHERE in_sipw OR in_kipw OR in_yipw) AS in_ipw
      FROM mnp_details
      WHERE mnp_date = (SELECT max(mnp_date) FROM mnp_details)
      GROUP BY msisdn)
WHERE if(msisdn LIKE '2011%', nprefix IN ('QPI', 'QPE', 'QPQ') AND (in_udc OR in_ipw),
         nprefix = 'QPM' AND NOT in_udc)
