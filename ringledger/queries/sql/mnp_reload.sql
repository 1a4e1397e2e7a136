-- uses: mnp_stream_ingest
FROM mnp_stream_ingest
UNION ALL
SELECT mnp_date, prefix, nprefix, count(*)
FROM mnp_details
ANTI JOIN drop_files ON file_date = mnp_date AND file_kind = 'MNP' AND size_bytes >= 100
GROUP BY ALL
