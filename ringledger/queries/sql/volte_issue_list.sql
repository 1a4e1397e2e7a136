-- uses: latest_day, latest_run
SELECT msisdn, imsi, epsprofileid, epsindmappingcontextid, impi, udc_issue,
       coalesce(['N', 'Y'][in_sipw::INT + 1], 'N/A') AS sipw,
       coalesce(['N', 'Y'][in_kipw::INT + 1], 'N/A') AS kipw,
       coalesce(['N', 'Y'][in_yipw::INT + 1], 'N/A') AS yipw,
       CASE status WHEN 'OK' THEN 'OK' WHEN 'MISSING' THEN 'Missing from Node(s)'
                   WHEN 'PATTERN_MISMATCH' THEN 'NAPTR Mismatch' ELSE 'Not in IPW' END AS ipw_status
FROM latest_day LEFT JOIN latest_run USING (msisdn)
WHERE volte AND NOT (udc_issue = '-' AND ipw_status = 'OK')
