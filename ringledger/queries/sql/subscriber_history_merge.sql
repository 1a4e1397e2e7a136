-- uses: subscribers, snapshot_days
WITH profiles AS (
    SELECT mscid, cdrtime,
           max(struct_pack(msisdn, imsi, tick, pdpcp, epsprofileid, epsindmappingcontextid))
               AS profile
    FROM subscribers
    GROUP BY ALL
), starts AS (
    SELECT *, (profile, day_no - 1) IS DISTINCT FROM
              lag((profile, day_no)) OVER (PARTITION BY mscid ORDER BY cdrtime) AS is_new
    FROM profiles JOIN snapshot_days USING (cdrtime)
), versions AS (
    SELECT *, max(cdrtime) FILTER (is_new) OVER (PARTITION BY mscid ORDER BY cdrtime) AS valid_from
    FROM starts
)
SELECT mscid, valid_from, next_day AS valid_to, profile.*
FROM versions
QUALIFY cdrtime = max(cdrtime) OVER (PARTITION BY mscid, valid_from)
