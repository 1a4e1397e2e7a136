-- uses: classified, snapshot_days
WITH states AS (
    SELECT mscid, cdrtime, next_day, bool_or(volte) AS volte, max(imsi) AS sim
    FROM classified JOIN snapshot_days USING (cdrtime)
    GROUP BY ALL
)
SELECT days.cdrtime, prev_day,
       count(*) - count(was.mscid) AS joined,
       count(*) - count(now.mscid) AS departed,
       count(*) FILTER (was.mscid = now.mscid) AS stayed,
       count(*) FILTER (now.volte > was.volte) AS volte_gained,
       count(*) FILTER (now.volte < was.volte) AS volte_lost,
       count(*) FILTER (nullif(was.sim, '') <> nullif(now.sim, '')) AS sim_changed
FROM states AS was
FULL JOIN states AS now ON was.mscid = now.mscid AND was.next_day = now.cdrtime
JOIN snapshot_days AS days ON days.cdrtime = coalesce(now.cdrtime, was.next_day)
WHERE prev_day IS NOT NULL
GROUP BY ALL
