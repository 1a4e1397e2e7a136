-- uses: latest_day
WITH handsets AS (
    SELECT *, epsimeisv[:8] AS handset_model FROM latest_day WHERE handset_model SIMILAR TO '[0-9]{8}'
)
SELECT DISTINCT mscid, msisdn, handset_model, volte_peers
FROM handsets
JOIN (SELECT handset_model, count(DISTINCT mscid) AS volte_peers
      FROM handsets WHERE volte AND udc_issue = '-' GROUP BY ALL) USING (handset_model)
WHERE circuit_switched AND epsprofileid <> ''
  AND mscid NOT IN (SELECT mscid FROM latest_day WHERE volte)
