-- uses: classified, snapshot_days
WITH faults AS (
    SELECT mscid, cdrtime, day_no,
           arg_min(udc_issue, (epsprofileid <> '', apn_mapped)) AS fault
    FROM classified JOIN snapshot_days USING (cdrtime)
    WHERE volte AND udc_issue <> '-'
    GROUP BY ALL
)
SELECT mscid, min(cdrtime) AS first_day, max(cdrtime) AS last_day, fault,
       count(*)::INT AS snapshot_days,
       max(cdrtime) = (SELECT max(cdrtime) FROM udc_snapshots) AS still_open
FROM (SELECT *, day_no - rank() OVER (PARTITION BY mscid, fault ORDER BY day_no) AS spell
      FROM faults)
GROUP BY mscid, fault, spell
