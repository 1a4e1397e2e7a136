SELECT cdrtime, id_type, id_value, count(DISTINCT mscid) AS subscriptions, count(*) AS records,
       min(mscid) AS first_mscid, max(mscid) AS last_mscid
FROM (SELECT cdrtime, mscid, unnest(['MSISDN', 'IMSI', 'IP']) AS id_type,
             unnest([msisdn, imsi, epsuseripv4address]) AS id_value
      FROM udc_snapshots)
WHERE id_value <> ''
GROUP BY ALL
HAVING subscriptions >= 2
