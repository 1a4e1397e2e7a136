-- Passes the smallest id along the links until none improves.
WITH RECURSIVE holders AS (
    SELECT DISTINCT mscid, id_type, id_value
    FROM (SELECT mscid, unnest([1, 2, 3]) AS id_type,
                 unnest([msisdn, imsi, epsimeisv[:14]]) AS id_value
          FROM udc_snapshots)
    WHERE id_value <> ''
), spokes AS (
    SELECT mscid, min(mscid) OVER (PARTITION BY id_type, id_value) AS hub FROM holders
), links (mscid, neighbour) AS (
    SELECT mscid, hub FROM spokes UNION SELECT hub, mscid FROM spokes
), smallest (mscid, cluster_id) USING KEY (mscid) AS (
    SELECT DISTINCT mscid, mscid FROM udc_snapshots
    UNION ALL
    SELECT links.neighbour, min(changed.cluster_id)
    FROM smallest AS changed
    JOIN links USING (mscid)
    JOIN recurring.smallest AS known ON known.mscid = links.neighbour
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY links.neighbour
)
SELECT mscid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM smallest
