-- uses: latest_day
WITH activity AS (
    SELECT mscid, max(moment)::DATE AS last_active
    FROM (SELECT mscid, stamp, try_strptime(stamp, '%Y%m%d%H%M%SZ') AS moment
          FROM (SELECT mscid, unnest([epslastactivitydate, epslastupdatelocationdate,
                                      imslastactivitydate]) AS stamp FROM udc_snapshots))
    WHERE strftime(moment, '%Y%m%d%H%M%SZ') = stamp AND stamp >= '0001'
    GROUP BY mscid
)
SELECT mscid, max(msisdn) AS msisdn, bool_or(volte) AS is_volte, last_active,
       (cdrtime - last_active)::INT AS idle_days
FROM latest_day JOIN activity USING (mscid)
WHERE cdrtime - last_active >= 90
GROUP BY mscid, cdrtime, last_active
