-- uses: subscriber_entries
SELECT file_name,
       count(part) AS entries,
       count(part) - count(mscid) AS entries_without_mscid,
       count(DISTINCT mscid) AS subscriptions,
       count(DISTINCT mscid) FILTER (msisdn <> '') AS records,
       subscriptions - records AS dropped_without_msisdn
FROM drop_files LEFT JOIN subscriber_entries USING (file_name)
WHERE file_kind = 'UDC'
GROUP BY file_name
