-- uses: search_matches
SELECT search_name,
       count(msisdn) AS matches,
       count(*) FILTER (tick = '215') AS volte,
       count(*) FILTER (tick = '215' AND epsinddefcontextid = '') AS volte_missing_apn,
       count(*) FILTER (epsstnsr <> '') AS with_stnsr,
       count(*) FILTER (epsstnsr LIKE '201100000000%') AS special_stnsr,
       count(*) FILTER (epsuseripv4address <> '') AS with_ip,
       count(*) FILTER (epsaccessrestriction = '0') AS vowifi,
       count(DISTINCT apn_code) FILTER (apn_code <> '') AS apn_codes
FROM (SELECT unnest(['missing_apn', 'static_ip', 'legacy_voice']) AS search_name)
LEFT JOIN search_matches USING (search_name)
GROUP BY search_name
