-- uses: classified
SELECT cdrtime,
       count(DISTINCT msisdn) AS total_subs,
       count(DISTINCT msisdn) FILTER (volte) AS volte_subs,
       count(DISTINCT msisdn) FILTER (epsaccessrestriction = '0') AS vowifi_subs,
       count(DISTINCT msisdn) FILTER (five_g) AS fiveg_subs,
       count(DISTINCT msisdn) FILTER (circuit_switched AND epsprofileid <> '') AS fourg_cs_subs,
       count(DISTINCT msisdn) FILTER (circuit_switched AND epsprofileid = '') AS twog3g_subs,
       count(DISTINCT msisdn) FILTER (volte AND udc_issue = '-') AS healthy_volte,
       count(DISTINCT msisdn) FILTER (volte AND udc_issue <> '-') AS unhealthy_volte
FROM classified
WHERE cdrtime >= (SELECT max(cdrtime) - 7 FROM udc_snapshots)
GROUP BY cdrtime
