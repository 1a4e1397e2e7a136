-- uses: voice_metrics
SELECT cdrtime, records, total_subs, volte_subs, vowifi_subs, roaming_subs
FROM voice_metrics
JOIN (SELECT cdrtime, count(*) AS records FROM udc_snapshots GROUP BY cdrtime) USING (cdrtime)
