-- uses: latest_day
SELECT 'missing_apn' AS search_name, * FROM latest_day
WHERE volte AND pdpcp[:1] IN ('4', '5') AND epsinddefcontextid = ''
UNION ALL
SELECT 'static_ip', * FROM latest_day
WHERE '145$' IN epsuseripv4address AND epsaccessrestriction = '0' AND imsi LIKE '001011%'
UNION ALL
SELECT 'legacy_voice', * FROM latest_day
WHERE tick IN ('201', '203', '205') AND epsaccessrestriction <> '0'
  AND "hold" = '1' AND cfu = '0' AND epsstnsr = ''
