-- Every routed number against every snapshot day.
-- uses: subscribers, snapshot_days, latest_run
SELECT cdrtime, msisdn, tick, in_sipw, in_kipw, in_yipw
FROM (SELECT *, unnest((SELECT list(cdrtime) FROM snapshot_days)) AS cdrtime
      FROM latest_run WHERE msisdn LIKE '201%')
LEFT JOIN subscribers USING (cdrtime, msisdn)
WHERE tick IS DISTINCT FROM '215'
